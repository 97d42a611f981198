WITH {{models}}
SELECT model_id, (SELECT count(*) FROM saved_trees AS trees WHERE trees.model_id = saved_models.model_id)::INT AS num_trees,
    recency IS NOT NULL AS model_loaded, if(recency IS NULL, 'unavailable', 'healthy') AS status,
    complete_models.feature_names, complete_models.classes, coalesce(recency = 1, false) AS is_current
FROM saved_models LEFT JOIN complete_models USING (model_id)
