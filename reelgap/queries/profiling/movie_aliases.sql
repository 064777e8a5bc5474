-- The aliases of well-voted movies.
-- uses: rated_movies
SELECT imdb_akas.*, lower(title) = lower(original_title) AS keeps_title
FROM imdb_akas JOIN rated_movies USING (title_id) WHERE num_votes >= 1000
