SELECT (row_number() OVER (ORDER BY min(specimen_id)))::INT AS seen_no, species,
    min(specimen_id) AS first_specimen_id, count(*) OVER () AS num_classes
FROM specimens GROUP BY species
