WITH {{specimens}},
faults AS (
    SELECT lot_id, specimen_id, measure_name AS column_name, value IS NULL OR isnan(value) AS missing, value < 0 AS negative
    FROM specimen_values
    UNION ALL
    SELECT lot_id, specimen_id, 'species', species IS NULL, false FROM specimens
)
SELECT lot_id, column_name, count(*) AS lot_rows, count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (negative) AS negative_rows, min(specimen_id) FILTER (missing OR negative) AS first_specimen_id
FROM faults
GROUP BY lot_id, column_name
HAVING first_specimen_id IS NOT NULL
