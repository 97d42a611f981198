finite_specimens AS (
    SELECT *, [sepal_length, sepal_width, petal_length, petal_width] AS point
    FROM specimens
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
),
clean_specimens AS (
    SELECT * FROM finite_specimens WHERE list_min(point) >= 0 AND species IN ('corvella', 'melandra', 'tessarine')
),
specimen_values AS (
    SELECT specimen_id, lot_id, species,
        unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS measure_name,
        unnest([sepal_length, sepal_width, petal_length, petal_width]) AS value
    FROM specimens
)
