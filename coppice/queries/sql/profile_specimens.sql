SELECT (SELECT count(*) FROM specimens) AS num_rows, count(*)::INT AS num_columns, list(column_name) AS column_names,
    (SELECT count(*) FROM (SELECT DISTINCT species FROM specimens)) AS num_classes
FROM (DESCRIBE specimens)
