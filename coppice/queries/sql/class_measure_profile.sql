WITH {{specimens}}
SELECT species, measure_name, count(*) AS num_rows, count(finite) AS finite_rows, min(finite) AS min_value,
    max(finite) AS max_value, avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS finite FROM specimen_values)
GROUP BY species, measure_name
