WITH {{specimens}},
measures AS (SELECT unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure_name),
column_types AS (SELECT column_name, column_type FROM (DESCRIBE specimens)),
checks(check_name, column_name, violations) AS (
    SELECT 'no_missing', measure_name, count(specimen_id) FILTER (value IS NULL OR isnan(value))
    FROM measures LEFT JOIN specimen_values USING (measure_name) GROUP BY measure_name
    UNION ALL
    SELECT 'non_negative', measure_name, count(specimen_id) FILTER (value IS NULL OR isnan(value) OR value < 0)
    FROM measures LEFT JOIN specimen_values USING (measure_name) GROUP BY measure_name
    UNION ALL
    SELECT 'no_missing', 'species', count(*) - count(species) FROM specimens
    UNION ALL
    SELECT 'numeric', column_name, (NOT regexp_matches(column_type, '^(DOUBLE|FLOAT|DECIMAL|BOOLEAN)|INT(EGER)?$'))::INT
    FROM column_types JOIN measures ON column_name = measure_name
    UNION ALL
    SELECT 'label_text', column_name, (column_type <> 'VARCHAR')::INT FROM column_types WHERE column_name = 'species'
    UNION ALL
    SELECT 'classes', 'species', 3 + count(*) - 2 * count(*) FILTER (species IN ('corvella', 'melandra', 'tessarine'))
    FROM (SELECT DISTINCT species FROM specimens)
)
SELECT check_name, column_name, (SELECT count(*) FROM specimens) AS rows_checked, violations, violations = 0 AS passed
FROM checks
