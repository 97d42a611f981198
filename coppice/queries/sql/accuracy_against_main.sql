WITH {{metrics}},
counted AS (
    SELECT run_id, dataset_id, branch_name, finished_at, value AS accuracy
    FROM metric_files JOIN metrics USING (run_id)
    WHERE metric = 'accuracy' AND value BETWEEN 0 AND 1 AND dataset_id IS NOT NULL
)
SELECT proposed.run_id, proposed.dataset_id, proposed.accuracy, baseline.run_id AS baseline_run_id,
    baseline.accuracy AS baseline_accuracy, proposed.accuracy - baseline.accuracy AS accuracy_change
FROM counted AS proposed
LEFT JOIN (SELECT * FROM counted WHERE branch_name = 'main') AS baseline
    ON baseline.dataset_id = proposed.dataset_id AND baseline.finished_at < proposed.finished_at
WHERE proposed.branch_name IS DISTINCT FROM 'main'
QUALIFY row_number() OVER (PARTITION BY proposed.run_id ORDER BY baseline.finished_at DESC, baseline.run_id DESC) = 1
