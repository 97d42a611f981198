texts AS (SELECT run_id AS file_key, file_text FROM metric_files),
{{csv}},
sound_runs AS (SELECT file_key AS run_id FROM loaded WHERE header = ['metric', 'value']),
metrics AS (
    SELECT run_id, names.content AS metric, last(numbers.number ORDER BY row_no) AS value
    FROM (SELECT * FROM data_cells WHERE column_no = 1) AS names
    JOIN (SELECT * FROM data_cells WHERE column_no = 2) AS numbers USING (file_key, row_no)
    JOIN sound_runs ON run_id = names.file_key
    WHERE names.content IS NOT NULL
    GROUP BY run_id, names.content
)
