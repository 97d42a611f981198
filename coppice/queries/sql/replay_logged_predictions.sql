WITH {{logs}},
points AS (SELECT point FROM finite_predictions),
{{current_answers}}
SELECT first_line_id, pod, event_time, species AS logged_species, finite_predictions.confidence AS logged_confidence,
    prediction AS new_species, answers.confidence AS new_confidence
FROM finite_predictions JOIN answers USING (point)
WHERE species IS DISTINCT FROM prediction
