-- uses: rated_movies
SELECT vote_band < 'd' AS passes_cut, count(*) AS n_movies, count(*) FILTER (is_adult = 1) AS n_adult
FROM rated_movies WHERE vote_band < 'e' GROUP BY passes_cut
