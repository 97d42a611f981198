WITH {{specimens}},
points AS (SELECT point FROM finite_specimens),
{{current_answers}}
SELECT specimen_id, class_code, prediction AS predicted_species, confidence
FROM specimens LEFT JOIN finite_specimens USING (specimen_id) LEFT JOIN answers USING (point)
