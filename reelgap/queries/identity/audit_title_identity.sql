-- uses: build_id_bridge latest_lookup_state
WITH fetches AS (
    SELECT title_id, imdb_id,
           CASE WHEN http_status = 404 THEN 'not_found' WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN imdb_id IS NULL THEN 'no_identity' WHEN imdb_id = title_id THEN 'matching'
                ELSE 'other_film' END AS outcome
    FROM latest_lookup_state WHERE kind = 'movie'
)
SELECT title_id, match_method, count(*) FILTER (outcome = 'matching') > 0 AS confirmed,
       count(*) FILTER (outcome = 'matching') AS n_matching, count(*) FILTER (outcome = 'other_film') AS n_other_film,
       count(*) FILTER (outcome = 'no_identity') AS n_no_identity,
       count(*) FILTER (outcome = 'not_found') AS n_not_found, count(*) FILTER (outcome = 'failed') AS n_failed,
       coalesce(string_agg(DISTINCT imdb_id, ',' ORDER BY imdb_id) FILTER (outcome = 'other_film'), '') AS other_films
FROM build_id_bridge LEFT JOIN fetches USING (title_id)
GROUP BY title_id, match_method
