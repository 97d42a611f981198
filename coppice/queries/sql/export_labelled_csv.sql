SELECT if(isnan(sepal_length), NULL, sepal_length) AS sepal_length,
    if(isnan(sepal_width), NULL, sepal_width) AS sepal_width,
    if(isnan(petal_length), NULL, petal_length) AS petal_length,
    if(isnan(petal_width), NULL, petal_width) AS petal_width,
    nullif(species, '') AS species
FROM specimens
