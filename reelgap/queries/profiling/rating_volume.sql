SELECT film_id, film_name, release_year, count(rating) AS n_ratings,
       round(sum(rating * 1000)::BIGINT / n_ratings) / 1000 AS mean_rating
FROM letterboxd_films LEFT JOIN letterboxd_ratings USING (film_id) GROUP BY film_id, film_name, release_year
