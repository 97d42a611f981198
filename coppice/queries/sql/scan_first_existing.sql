WITH {{deliveries}}
SELECT dataset_id, file_path, path_no, header IS NOT NULL AS loads, num_rows
FROM datasets LEFT JOIN sources USING (dataset_id) LEFT JOIN file_facts USING (file_path)
