-- uses: rating_volume
SELECT release_year, count(*) AS n_films, sum(n_ratings)::BIGINT AS n_ratings
FROM rating_volume WHERE release_year >= 2021 GROUP BY release_year
