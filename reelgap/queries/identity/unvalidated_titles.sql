-- uses: validate_id_bridge
SELECT title_id, title, year, tmdb_id, match_method
FROM validate_id_bridge JOIN title_frame USING (title_id) WHERE n_valid = 0
