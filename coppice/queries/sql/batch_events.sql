WITH {{requests}}
SELECT request_id, 'batch_prediction' AS event_name, trace_id, event_time, num_records AS batch_size, latency_ms,
    'success' AS status, 'RandomForestClassifier' AS model_type, 4 AS feature_count
FROM requests WHERE endpoint = '/predict_batch' AND outcome = 'ok' AND num_records > 0
