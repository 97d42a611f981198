-- Reads texts(file_key, file_text) as CSV.
csv_lines AS (
    SELECT file_key, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no
    FROM (
        SELECT file_key, list_filter(
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> ''
        ) AS lines
        FROM texts
    )
),
csv_cells AS (
    SELECT file_key, row_no, column_no,
        CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS cell
    FROM (
        SELECT file_key, row_no, unnest(raws) AS raw, generate_subscripts(raws, 1) AS column_no
        FROM (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raws FROM csv_lines)
    )
),
loaded AS (
    SELECT file_key, max(row_no)::BIGINT AS num_rows,
        list(cell ORDER BY column_no) FILTER (row_no = 0) AS header
    FROM csv_cells
    WHERE file_key NOT IN (
        SELECT file_key FROM csv_lines WHERE NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
    )
    GROUP BY file_key
    HAVING count(DISTINCT cell) FILTER (row_no = 0) = max(column_no)
),
header_cells AS (
    SELECT file_key, column_no, cell AS column_name FROM csv_cells JOIN loaded USING (file_key) WHERE row_no = 0
),
data_cells AS (
    SELECT file_key, row_no, column_no, column_name,
        CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN cell END AS content,
        CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(cell, ' ') AS DOUBLE) END AS number
    FROM csv_lines
    JOIN header_cells USING (file_key)
    LEFT JOIN csv_cells USING (file_key, row_no, column_no)
    WHERE row_no > 0
)
