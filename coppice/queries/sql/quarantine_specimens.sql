WITH {{specimens}}
SELECT specimen_id, lot_id,
    bool_or(value IS NULL OR isnan(value)) AS missing_measure,
    count(*) FILTER (isinf(value)) > 0 AS infinite_measure,
    count(*) FILTER (value < 0) > 0 AS negative_measure,
    species IS NULL AS missing_label,
    coalesce(species NOT IN ('corvella', 'melandra', 'tessarine'), false) AS unexpected_label
FROM specimen_values ANTI JOIN clean_specimens USING (specimen_id)
GROUP BY specimen_id, lot_id, species
