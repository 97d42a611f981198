WITH {{requests}},
{{two_answers}}
SELECT earlier.prediction AS previous_species, later.prediction AS current_species,
    count(*) AS num_records, count(DISTINCT request_id) AS num_requests,
    avg(earlier.confidence) AS previous_confidence, avg(later.confidence) AS current_confidence
FROM ok_records
JOIN (SELECT * FROM answers WHERE recency = 2) AS earlier USING (point)
JOIN (SELECT * FROM answers WHERE recency = 1) AS later USING (point)
GROUP BY 1, 2
