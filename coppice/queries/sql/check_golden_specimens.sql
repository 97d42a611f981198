WITH {{specimens}},
points AS (SELECT specimen_id, point FROM finite_specimens WHERE golden),
{{all_answers}},
cases AS (
    SELECT specimen_id, species, unnest((SELECT list(model_id) FROM complete_models)) AS model_id
    FROM specimens WHERE golden
)
SELECT model_id, specimen_id, prediction AS predicted_species, confidence,
    coalesce(prediction = species AND confidence > 0.8, false) AS passed
FROM cases LEFT JOIN points USING (specimen_id) LEFT JOIN answers USING (model_id, point)
