-- uses: rated_movies rating_volume
WITH matched AS (
    SELECT *, (SELECT max(n_ratings) FROM rating_volume
               WHERE lower(film_name) = lower(primary_title) AND release_year = start_year) AS volume
    FROM rated_movies
)
SELECT grain, bucket, count(*) AS n_movies, count(volume) AS n_matched, count(*) FILTER (volume >= 30) AS n_30,
       count(*) FILTER (volume >= 100) AS n_100, count(*) FILTER (volume >= 1000) AS n_1000,
       round(1000 * n_matched / n_movies) / 10 AS pct_matched, round(1000 * n_100 / n_movies) / 10 AS pct_100
FROM (SELECT 'vote_band' AS grain, vote_band AS bucket, volume FROM matched
      UNION ALL SELECT 'decade', decade::VARCHAR, volume FROM matched WHERE num_votes >= 1000 AND decade >= 1920)
GROUP BY grain, bucket
