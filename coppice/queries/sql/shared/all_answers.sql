{{models}},
chosen_models AS (SELECT * FROM complete_models),
{{forest}}
