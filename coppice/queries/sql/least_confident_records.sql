WITH {{requests}},
{{current_answers}}
SELECT prediction AS species,
    (row_number() OVER (PARTITION BY prediction ORDER BY confidence, request_id, record_no))::INT AS doubt_rank,
    request_id, record_no, confidence,
    point[1] AS sepal_length, point[2] AS sepal_width, point[3] AS petal_length, point[4] AS petal_width
FROM ok_records JOIN answers USING (point)
QUALIFY doubt_rank <= 100
