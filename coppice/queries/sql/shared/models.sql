complete_models AS (
    SELECT *, row_number() OVER (ORDER BY model_id DESC) AS recency
    FROM saved_models
    WHERE classes IS NOT NULL AND model_id IN (SELECT model_id FROM saved_trees)
)
