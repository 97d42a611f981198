WITH {{requests}}
SELECT request_id, if(endpoint = '/predict', 'prediction_error', 'batch_prediction_error') AS event_name,
    trace_id, event_time, record_no, field_name, field_name || ' of record ' || record_no || ' is not finite' AS error_text
FROM requests JOIN measure_fields USING (request_id)
WHERE outcome = 'failed' AND NOT isfinite(value)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY record_no, field_no) = 1
