WITH {{deliveries}}
SELECT dataset_id, check_name, coalesce(passed, false) AS passed
FROM (
    SELECT dataset_id,
        unnest(['exists', 'shape', 'columns', 'no_missing', 'numeric', 'label_text', 'classes', 'non_negative']) AS check_name,
        unnest([
            file_path IS NOT NULL,
            num_rows = expected_rows AND len(header) = 5,
            right_header,
            missing_cells = 0,
            num_rows > 0 AND has_measures AND word_measures = 0,
            word_labels > 0,
            labels = ['corvella', 'melandra', 'tessarine'],
            has_measures AND unsound_measures = 0
        ]) AS passed
    FROM datasets LEFT JOIN sources USING (dataset_id) LEFT JOIN file_facts USING (file_path)
)
