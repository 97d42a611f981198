WITH {{requests}}
SELECT request_id, record_no,
    point[1] AS sepal_length, point[2] AS sepal_width, point[3] AS petal_length, point[4] AS petal_width
FROM requests JOIN records USING (request_id)
WHERE endpoint = '/predict_batch' AND outcome <> 'rejected'
