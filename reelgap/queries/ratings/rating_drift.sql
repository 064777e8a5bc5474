-- uses: ratings_by_year primary_links title_frame
WITH years AS (FROM ratings_by_year JOIN primary_links USING (movie_id) SEMI JOIN title_frame USING (title_id))
SELECT title_id, rating_year, n_ratings, mean_rating, title_mean, mean_rating - title_mean AS deviation
FROM years
JOIN (SELECT title_id, weighted_avg(mean_rating, n_ratings) AS title_mean FROM years GROUP BY title_id) USING (title_id)
