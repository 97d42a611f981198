texts AS (SELECT file_path AS file_key, file_text FROM csv_files),
{{csv}},
-- What the data checks need to know about every file that loads.
file_facts AS (
    SELECT file_key AS file_path, num_rows, header,
        header = ['sepal_length', 'sepal_width', 'petal_length', 'petal_width', 'species'] AS right_header,
        list_has_all(header, ['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS has_measures,
        count(row_no) FILTER (content IS NULL) AS missing_cells,
        count(*) FILTER (is_measure AND content IS NOT NULL AND number IS NULL) AS word_measures,
        count(*) FILTER (is_measure AND (number IS NULL OR number < 0)) AS unsound_measures,
        count(*) FILTER (column_name = 'species' AND content IS NOT NULL AND number IS NULL) AS word_labels,
        coalesce(list_sort(list(DISTINCT coalesce(content, '')) FILTER (column_name = 'species')), []) AS labels
    FROM loaded
    LEFT JOIN (
        SELECT *, column_name IN ('sepal_length', 'sepal_width', 'petal_length', 'petal_width') AS is_measure
        FROM data_cells
    ) USING (file_key)
    GROUP BY file_key, num_rows, header
),
sources AS (
    SELECT dataset_id, arg_min(file_path, path_no) AS file_path, min(path_no)::INT AS path_no
    FROM (
        SELECT dataset_id, unnest(search_paths) AS file_path, generate_subscripts(search_paths, 1) AS path_no
        FROM datasets
    )
    JOIN csv_files USING (file_path)
    GROUP BY dataset_id
)
