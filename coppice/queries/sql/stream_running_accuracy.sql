WITH {{specimens}},
points AS (SELECT specimen_id, point FROM clean_specimens),
{{current_answers}}
SELECT site, count(*) AS rows_seen, count(point) AS clean_rows, count(*) FILTER (species = prediction) AS correct,
    correct / nullif(clean_rows, 0) AS accuracy, coalesce(accuracy >= 0.88, false) AS passed
FROM specimens LEFT JOIN points USING (specimen_id) LEFT JOIN answers USING (point)
GROUP BY site
