WITH {{deliveries}},
typed AS (
    SELECT file_key AS file_path, column_no::INT AS column_no, column_name,
        CASE
            WHEN count(row_no) = 0 THEN 'string'
            WHEN count(row_no) = count(*) FILTER (lower(content) IN ('true', 'false')) THEN 'boolean'
            WHEN count(row_no) = count(TRY_CAST(content AS BIGINT)) FILTER (regexp_full_match(content, ' *[+-]?[0-9]+ *'))
                THEN 'bigint'
            WHEN count(content) = count(number) THEN 'double'
            ELSE 'string'
        END AS inferred_type,
        count(row_no) - count(content) AS missing_cells
    FROM header_cells LEFT JOIN data_cells USING (file_key, column_no, column_name)
    GROUP BY file_key, column_no, column_name
)
SELECT *, CASE
    WHEN column_name IN ('sepal_length', 'sepal_width', 'petal_length', 'petal_width') THEN inferred_type <> 'string'
    WHEN column_name = 'species' THEN inferred_type = 'string'
END AS type_ok
FROM typed
