WITH steps AS (
    SELECT line_id, pod, logged_at, log_line,
        lead(log_line) OVER pod_order AS next_line, lead(logged_at) OVER pod_order AS next_time
    FROM (SELECT DISTINCT * FROM service_logs)
    WHERE log_line IN ('startup: model loaded', 'startup: training', 'startup: model saved')
    WINDOW pod_order AS (PARTITION BY pod ORDER BY logged_at, line_id)
)
SELECT line_id, pod, logged_at AS started_at,
    (row_number() OVER (PARTITION BY pod ORDER BY logged_at, line_id))::INT AS start_no,
    CASE
        WHEN log_line = 'startup: model loaded' THEN 'loaded'
        WHEN next_line = 'startup: model saved' THEN 'trained'
        ELSE 'unfinished'
    END AS start_action,
    CASE WHEN start_action = 'trained' THEN (epoch_us(next_time) - epoch_us(logged_at)) / 1e6 END AS training_seconds
FROM steps WHERE log_line <> 'startup: model saved'
