-- uses: validate_id_bridge
SELECT count(*) AS n_without_id, count(tmdb_id) AS n_recovered, count(*) - count(tmdb_id) AS n_still_missing
FROM validate_id_bridge WHERE previous_id IS NULL
