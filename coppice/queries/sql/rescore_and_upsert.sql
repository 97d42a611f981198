WITH {{requests}},
{{two_answers}}
SELECT request_id, record_no, model_id, prediction AS species, confidence,
    lead(prediction) OVER newest_first AS replaced_species
FROM ok_records JOIN answers USING (point)
WHERE recency = 2 AND received_at < TIMESTAMP '2025-03-12' OR recency = 1 AND received_at >= TIMESTAMP '2025-03-09'
WINDOW newest_first AS (PARTITION BY request_id, record_no ORDER BY recency)
QUALIFY row_number() OVER newest_first = 1
