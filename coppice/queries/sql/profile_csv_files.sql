WITH {{deliveries}}
SELECT file_path, header IS NOT NULL AS loads, num_rows, len(header)::INT AS num_columns, header AS column_names,
    CASE WHEN header IS NOT NULL THEN list_filter(
        ['sepal_length', 'sepal_width', 'petal_length', 'petal_width', 'species'], lambda c: NOT list_contains(header, c)
    ) END AS absent_columns,
    CASE WHEN list_contains(header, 'species') THEN len(labels) END AS num_classes
FROM csv_files LEFT JOIN file_facts USING (file_path)
