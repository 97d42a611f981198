WITH {{specimens}},
codes AS (
    SELECT species, (row_number() OVER (ORDER BY species) - 1)::INT AS class_code
    FROM (SELECT DISTINCT species FROM specimens WHERE species IS NOT NULL)
)
SELECT specimen_id, point AS features, class_code, species AS decoded_species
FROM finite_specimens JOIN codes USING (species)
