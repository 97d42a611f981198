WITH {{requests}},
{{current_answers}}
SELECT request_id, num_records AS batch_size, coalesce(species, []) AS species, coalesce(confidences, []) AS confidences
FROM requests
LEFT JOIN (
    SELECT request_id, list(prediction ORDER BY record_no) AS species, list(confidence ORDER BY record_no) AS confidences
    FROM ok_records JOIN answers USING (point) GROUP BY request_id
) USING (request_id)
WHERE endpoint = '/predict_batch' AND outcome = 'ok'
