WITH {{requests}},
{{current_answers}}
SELECT request_id, 'prediction' AS event_name, trace_id, event_time,
    point[1] AS sepal_length, point[2] AS sepal_width, point[3] AS petal_length, point[4] AS petal_width,
    prediction AS species, confidence, latency_ms, 'success' AS status
FROM requests JOIN records USING (request_id) JOIN answers USING (point)
WHERE endpoint = '/predict' AND outcome = 'ok'
