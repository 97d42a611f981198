SELECT species, count(*) AS num_rows, count(*) / sum(count(*)) OVER () AS row_share,
    (row_number() OVER (ORDER BY count(*) DESC, species))::INT AS size_rank
FROM specimens WHERE species IS NOT NULL GROUP BY species
