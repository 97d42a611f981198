WITH {{requests}},
{{all_answers}},
routed AS (
    SELECT request_id, point, rollout_id, model_id
    FROM ok_records LEFT JOIN rollouts ON started_at <= received_at
    WHERE endpoint = '/predict'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY started_at DESC, rollout_id DESC) = 1
)
SELECT request_id, rollout_id, model_id, prediction IS NOT NULL AS model_loaded, prediction AS species, confidence
FROM routed LEFT JOIN answers USING (model_id, point)
