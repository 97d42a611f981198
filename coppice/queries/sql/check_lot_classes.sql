WITH lots AS (
    SELECT lot_id, list_sort(list_distinct(list(species))) AS found, count(*) - count(species) AS null_labels,
        ['corvella', 'melandra', 'tessarine'] AS expected
    FROM specimens GROUP BY lot_id
)
SELECT lot_id, len(found) + (null_labels > 0)::INT AS num_classes,
    list_filter(expected, lambda c: NOT list_contains(found, c)) AS absent_classes,
    list_filter(found, lambda c: NOT list_contains(expected, c)) AS unexpected_classes,
    null_labels, found = expected AND null_labels = 0 AS passed
FROM lots
