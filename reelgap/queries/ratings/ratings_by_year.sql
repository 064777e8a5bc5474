SELECT movie_id, year(make_timestamp(ts * 1000000))::INTEGER AS rating_year, count(*) AS n_ratings,
       round(sum(rating * 10000)::BIGINT / count(*)) / 10000 AS mean_rating
FROM ml32_ratings GROUP BY movie_id, rating_year
