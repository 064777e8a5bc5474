-- uses: rated_movies
SELECT vote_band, count(*) AS n_movies, (sum(n_movies) OVER (ORDER BY min(num_votes) DESC))::BIGINT AS n_kept,
       round(sum(average_rating * 100)::BIGINT / n_movies) / 100 AS mean_rating,
       round(round(100 * stddev_samp(average_rating), 9)) / 100 AS sd_rating
FROM rated_movies GROUP BY vote_band
