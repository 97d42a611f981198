WITH {{deliveries}}
SELECT file_path,
    CASE
        WHEN header IS NULL THEN 'unreadable'
        WHEN NOT right_header THEN 'columns'
        WHEN missing_cells > 0 THEN 'missing'
        WHEN word_measures > 0 THEN 'numeric'
        WHEN unsound_measures > 0 THEN 'negative'
        WHEN labels <> ['corvella', 'melandra', 'tessarine'] THEN 'classes'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'accepted', num_rows, 0) AS rows_appended
FROM csv_files LEFT JOIN file_facts USING (file_path)
