-- uses: rated_movies
SELECT decade, count(*) FILTER (num_votes >= 100) AS n_100, count(*) FILTER (num_votes >= 1000) AS n_1k,
       count(*) FILTER (num_votes >= 5000) AS n_5k, count(*) FILTER (num_votes >= 25000) AS n_25k,
       count(*) FILTER (num_votes >= 100000) AS n_100k,
       round((sum(average_rating * 100) FILTER (described))::BIGINT / n_1k) / 100 AS mean_rating,
       round(sum(num_votes) FILTER (described) / n_1k)::BIGINT AS mean_votes,
       median(num_votes) FILTER (described) AS median_votes
FROM (SELECT *, num_votes >= 1000 AND decade >= 1920 AS described FROM rated_movies)
WHERE decade >= 1900 GROUP BY decade
