WITH {{logs}},
{{specimens}},
baseline AS (
    SELECT measure_name, avg(value) AS centre, stddev_samp(value) AS spread, min(value) AS low, max(value) AS high
    FROM specimen_values SEMI JOIN clean_specimens USING (specimen_id) GROUP BY measure_name
),
inputs AS (
    SELECT event_time::DATE AS event_day, unnest(point) AS value,
        unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure_name
    FROM finite_predictions
)
SELECT event_day, measure_name, count(*) AS num_inputs, avg(value) AS mean_value,
    (avg(value) - max(centre)) / nullif(max(spread), 0) AS mean_shift,
    count(*) FILTER (value < low) AS below_range, count(*) FILTER (value > high) AS above_range
FROM inputs LEFT JOIN baseline USING (measure_name) GROUP BY event_day, measure_name
