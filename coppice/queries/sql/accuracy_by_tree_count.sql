WITH {{specimens}},
points AS (SELECT point FROM clean_specimens),
{{current_answers}},
running AS (
    SELECT *, sum(share) OVER (PARTITION BY point, class_code ORDER BY tree_id) AS total FROM leaf_shares
),
leaders AS (
    SELECT tree_id, point, classes[class_code + 1] AS prediction
    FROM running JOIN chosen_models USING (model_id)
    QUALIFY row_number() OVER (PARTITION BY tree_id, point ORDER BY total DESC, class_code) = 1
),
steps AS (
    SELECT tree_id, species, prediction, lag(prediction) OVER (PARTITION BY specimen_id ORDER BY tree_id) AS earlier
    FROM clean_specimens JOIN leaders USING (point)
)
SELECT (row_number() OVER (ORDER BY tree_id))::INT AS num_trees, count(*) FILTER (species = prediction) AS correct,
    correct / nullif(count(species), 0) AS accuracy, count(*) FILTER (prediction <> earlier) AS changed
FROM saved_trees JOIN chosen_models USING (model_id) LEFT JOIN steps USING (tree_id)
GROUP BY tree_id
