-- The three raw ratings tables in one shape, with whether each row's film is listed.
SELECT 'letterboxd' AS source, user_name AS rater, film_id AS film, rating::DECIMAL(9, 1) AS rating,
       film_id IN (SELECT film_id FROM letterboxd_films) AS listed
FROM letterboxd_ratings
UNION ALL
SELECT source, user_id::VARCHAR, movie_id::VARCHAR, rating, movie_id IN (SELECT movie_id FROM movielens_links)
FROM (SELECT 'ml32' AS source, * FROM ml32_ratings UNION ALL SELECT 'ml1', * FROM ml1_ratings)
