WITH {{specimens}},
points AS (SELECT point FROM clean_specimens),
{{current_answers}},
bands AS (
    SELECT least(floor(confidence * 10), 9)::INT AS band, count(*) AS num_rows, avg(confidence) AS mean_confidence,
        count(*) FILTER (species = prediction) AS correct
    FROM clean_specimens JOIN answers USING (point) GROUP BY 1
)
SELECT band, num_rows, mean_confidence, correct / num_rows AS accuracy, (sum(num_rows) OVER upward)::BIGINT AS rows_from_band,
    sum(correct) OVER upward / sum(num_rows) OVER upward AS accuracy_from_band
FROM bands
WINDOW upward AS (ORDER BY band DESC)
