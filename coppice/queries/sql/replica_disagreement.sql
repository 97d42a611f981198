WITH {{logs}},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY sepal_length, sepal_width, petal_length, petal_width, species) AS alike
    FROM predictions
    WHERE list_count([sepal_length, sepal_width, petal_length, petal_width]) = 4 AND species IS NOT NULL
)
SELECT sepal_length, sepal_width, petal_length, petal_width, count(*) AS predictions, count(DISTINCT pod) AS pods,
    count(DISTINCT species)::INT AS num_species, first(species ORDER BY alike DESC, species) AS usual_species,
    count(*) - max(alike) AS other_answers
FROM counted GROUP BY 1, 2, 3, 4 HAVING num_species > 1
