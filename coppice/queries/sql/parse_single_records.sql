WITH {{requests}}
SELECT request_id, outcome <> 'rejected' AS is_valid,
    point[1] AS sepal_length, point[2] AS sepal_width, point[3] AS petal_length, point[4] AS petal_width
FROM requests LEFT JOIN (SELECT request_id, point FROM records WHERE is_valid) USING (request_id)
WHERE endpoint = '/predict'
