WITH {{specimens}},
points AS (SELECT point FROM finite_specimens),
{{current_answers}}
SELECT specimen_id, class_code, class_name, probability, is_predicted
FROM finite_specimens JOIN probabilities USING (point)
