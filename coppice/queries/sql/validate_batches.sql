WITH {{requests}}
SELECT request_id, num_records,
    CASE WHEN num_records IS NOT NULL THEN count(*) FILTER (NOT is_valid) END::INT AS invalid_records,
    min(record_no) FILTER (NOT is_valid) AS first_invalid, outcome
FROM requests LEFT JOIN records USING (request_id)
WHERE endpoint = '/predict_batch'
GROUP BY request_id, num_records, outcome
