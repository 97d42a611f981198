WITH {{logs}}
SELECT pod, count(*) AS predictions,
    count(*) FILTER (species IS NULL OR species NOT IN ('corvella', 'melandra', 'tessarine')) AS unknown_species,
    count(*) FILTER (confidence IS NULL OR confidence < 0 OR confidence > 1) AS bad_confidence,
    unknown_species = 0 AND bad_confidence = 0 AS passed
FROM predictions GROUP BY pod
