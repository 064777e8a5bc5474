-- uses: linked_titles
SELECT title_id, min(movie_id) AS movie_id, first(tmdb_id ORDER BY movie_id) AS tmdb_id, count(*) AS n_links
FROM linked_titles WHERE title_id IS NOT NULL GROUP BY title_id
