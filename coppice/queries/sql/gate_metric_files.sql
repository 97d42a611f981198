WITH {{metrics}},
flags AS (
    SELECT run_id,
        max(value) FILTER (metric = 'accuracy') AS accuracy,
        run_id IN (SELECT run_id FROM sound_runs) AS file_ok,
        count(*) FILTER (metric = 'accuracy' AND value BETWEEN 0 AND 1) > 0 AS range_ok,
        count(*) FILTER (metric = 'accuracy' AND value >= 0.88) > 0 AS threshold_ok,
        count(*) FILTER (metric = 'num_samples' AND trunc(value) = expected_rows) > 0 AS samples_ok,
        count(*) FILTER (metric = 'num_features' AND trunc(value) = 4) > 0 AS features_ok,
        count(*) FILTER (metric = 'num_classes' AND trunc(value) = 3) > 0 AS classes_ok
    FROM metric_files LEFT JOIN metrics USING (run_id) LEFT JOIN datasets USING (dataset_id)
    GROUP BY run_id
)
SELECT *, file_ok AND range_ok AND threshold_ok AND samples_ok AND features_ok AND classes_ok AS passed FROM flags
