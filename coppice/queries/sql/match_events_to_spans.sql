WITH {{logs}},
logged AS (
    SELECT regexp_replace(lower(trace_id), '^0x', '') AS id, count(*) AS num_events, max(latency_ms) AS latency_ms,
        bool_or(event_name IN ('prediction_error', 'batch_prediction_error', 'unhandled_exception')) AS event_failed
    FROM logged_events GROUP BY 1
),
traced AS (
    SELECT regexp_replace(lower(trace_id), '^0x', '') AS id, count(*) AS num_spans,
        max(epoch_us(ended_at) - epoch_us(started_at)) / 1000 AS span_ms, bool_or(status_code = 'ERROR') AS span_failed
    FROM (SELECT DISTINCT * FROM trace_spans) GROUP BY 1
)
SELECT id AS trace_id, coalesce(num_events, 0) AS num_events, coalesce(num_spans, 0) AS num_spans,
    CASE WHEN traced.id IS NULL THEN 'event_only' WHEN logged.id IS NULL THEN 'span_only' ELSE 'both' END AS match_state,
    latency_ms, span_ms, coalesce(event_failed OR span_failed, false) AS has_error
FROM logged FULL JOIN traced USING (id)
WHERE id <> repeat('0', 32)
