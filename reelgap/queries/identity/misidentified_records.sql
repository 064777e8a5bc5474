-- uses: build_id_bridge flatten_response_log
SELECT title_id, record.tmdb_id, imdb_id, title, match_method
FROM flatten_response_log record JOIN build_id_bridge USING (title_id)
WHERE imdb_id IS DISTINCT FROM title_id
