WITH {{specimens}},
points AS (SELECT point FROM finite_specimens),
{{current_answers}}
SELECT species, prediction AS predicted_species, count(*) AS num_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY species) AS species_share, avg(confidence) AS mean_confidence
FROM finite_specimens JOIN answers USING (point)
WHERE species IS NOT NULL
GROUP BY species, prediction
