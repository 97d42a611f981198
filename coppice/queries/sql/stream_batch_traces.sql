WITH {{logs}}
SELECT logged_events.trace_id, span_id, event_time, batch_size, latency_ms,
    span_attributes.model_type AS model_type, span_attributes.feature_count AS feature_count,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1000 AS span_ms
FROM logged_events JOIN (SELECT DISTINCT * FROM trace_spans) AS spans ON spans.trace_id = '0x' || logged_events.trace_id
WHERE event_name = 'batch_prediction' AND span_name = 'model_prediction_batch'
    AND logged_events.trace_id <> repeat('0', 32) AND abs(epoch_us(ended_at) - epoch_us(event_time)) <= 60000000
