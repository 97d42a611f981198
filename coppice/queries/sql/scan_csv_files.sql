WITH {{deliveries}}
SELECT file_key AS file_path, row_no::INT AS row_no,
    max(number) FILTER (column_name = 'sepal_length') AS sepal_length,
    max(number) FILTER (column_name = 'sepal_width') AS sepal_width,
    max(number) FILTER (column_name = 'petal_length') AS petal_length,
    max(number) FILTER (column_name = 'petal_width') AS petal_width,
    max(content) FILTER (column_name = 'species') AS species
FROM data_cells
GROUP BY file_key, row_no
