-- uses: build_id_bridge
SELECT title_id, title, year, primary_links.tmdb_id AS primary_id, best_slug.tmdb_id AS secondary_id
FROM build_id_bridge
JOIN title_frame USING (title_id) JOIN primary_links USING (title_id) JOIN best_slug USING (title_id)
WHERE match_method = 'conflict'
