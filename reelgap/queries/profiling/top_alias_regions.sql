-- uses: movie_aliases
SELECT *, round(1000 * n_titles / (SELECT count(*) FROM rated_movies WHERE num_votes >= 1000)) / 10 AS pct_movies
FROM (SELECT region_code, count(DISTINCT title_id) AS n_titles FROM movie_aliases GROUP BY region_code)
ORDER BY n_titles DESC, region_code NULLS LAST LIMIT 25
