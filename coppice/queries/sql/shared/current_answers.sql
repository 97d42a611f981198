{{models}},
chosen_models AS (SELECT * FROM complete_models WHERE recency = 1),
{{forest}}
