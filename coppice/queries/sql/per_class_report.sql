WITH {{specimens}},
points AS (SELECT point FROM clean_specimens),
{{all_answers}},
tallies AS (
    SELECT model_id, class AS species, count(*) FILTER (scored.species = class) AS support,
        count(*) FILTER (prediction = class) AS predicted_rows,
        count(*) FILTER (scored.species = class AND prediction = class) AS correct
    FROM (SELECT model_id, unnest(['corvella', 'melandra', 'tessarine']) AS class FROM complete_models)
    LEFT JOIN (SELECT * FROM clean_specimens JOIN answers USING (point)) AS scored USING (model_id)
    GROUP BY model_id, class
)
SELECT *, correct / greatest(predicted_rows, 1) AS precision_score, correct / greatest(support, 1) AS recall_score,
    2 * correct / greatest(support + predicted_rows, 1) AS f1_score
FROM tallies
