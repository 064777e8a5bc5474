-- uses: rating_drift
SELECT rating_year, count(*) AS n_titles, sum(n_ratings)::BIGINT AS n_ratings,
       count(*) FILTER (n_ratings >= 30) AS n_30, count(*) FILTER (n_ratings >= 100) AS n_100
FROM rating_drift GROUP BY rating_year
