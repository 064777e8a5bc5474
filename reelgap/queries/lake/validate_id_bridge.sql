-- uses: build_id_bridge flatten_response_log
WITH checked AS (
    SELECT title_id, slug, tmdb_id AS previous_id, match_method AS previous_method, coalesce(ids, []) AS ids
    FROM build_id_bridge
    LEFT JOIN (SELECT title_id, list_sort(list(tmdb_id)) AS ids FROM flatten_response_log
               WHERE imdb_id = title_id GROUP BY title_id) USING (title_id)
)
SELECT title_id, if(ids = [] OR list_contains(ids, previous_id), previous_id, ids[1]) AS tmdb_id, slug,
       CASE WHEN ids = [] THEN if(previous_id IS NULL, 'none', 'unvalidated')
            WHEN previous_method = 'conflict' THEN 'arbitrated'
            WHEN previous_method = 'none' THEN 'found'
            ELSE if(list_contains(ids, previous_id), previous_method, 'corrected') END AS match_method,
       previous_id, previous_method, len(ids) AS n_valid, coalesce(array_to_string(ids, ','), '') AS valid_ids
FROM checked
