WITH {{logs}}
SELECT event_name, error_text, count(*) AS num_events, count(DISTINCT pod) AS pods,
    count(*) FILTER (trace_id IS NULL OR trace_id = repeat('0', 32)) AS untraced,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM logged_events
WHERE event_name IN ('prediction_error', 'batch_prediction_error', 'unhandled_exception')
GROUP BY event_name, error_text
