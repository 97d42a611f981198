WITH {{logs}},
activity AS (
    SELECT date_trunc('hour', event_time) AS hour_start, pod, event_name, batch_size FROM logged_events
    UNION ALL BY NAME
    SELECT date_trunc('hour', logged_at) AS hour_start, pod, code FROM access_lines
)
SELECT hour_start,
    count(*) FILTER (event_name = 'prediction') AS predictions,
    count(*) FILTER (event_name = 'batch_prediction') AS batches,
    (predictions + coalesce(sum(batch_size) FILTER (event_name = 'batch_prediction'), 0))::BIGINT AS records_scored,
    count(*) FILTER (event_name IN ('prediction_error', 'batch_prediction_error', 'unhandled_exception')) AS errors,
    errors / nullif(predictions + batches + errors, 0) AS error_share,
    count(*) FILTER (code = '422') AS rejected_calls,
    count(*) FILTER (code = '503') AS unavailable_calls,
    count(DISTINCT pod) AS pods
FROM activity GROUP BY hour_start
