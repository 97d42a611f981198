WITH {{specimens}},
points AS (SELECT point FROM clean_specimens),
{{all_answers}}
SELECT model_id, count(species) AS num_samples, len(feature_names)::INT AS num_features,
    count(DISTINCT species)::INT AS num_classes, count(*) FILTER (species = prediction) AS correct,
    correct / nullif(num_samples, 0) AS accuracy, coalesce(accuracy >= 0.88, false) AS passed
FROM complete_models LEFT JOIN (SELECT * FROM clean_specimens JOIN answers USING (point)) USING (model_id)
GROUP BY model_id, feature_names
