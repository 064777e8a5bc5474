-- uses: edition_id_stability
SELECT count(*) AS n_ids, count(*) FILTER (status = 'same') AS n_same,
       count(*) FILTER (status = 'different') AS n_different, count(*) FILTER (status = 'missing') AS n_missing,
       count(title_id) AS n_linked, count(*) FILTER (reaches_movie) AS n_reaching_movie
FROM edition_id_stability
