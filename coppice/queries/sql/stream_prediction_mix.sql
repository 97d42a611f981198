WITH {{logs}}
SELECT event_time::DATE AS event_day, species, count(*) AS predictions,
    avg(confidence) FILTER (confidence BETWEEN 0 AND 1) AS mean_confidence,
    count(*) FILTER (confidence > 0.8 AND confidence <= 1) AS confident
FROM predictions GROUP BY 1, 2
