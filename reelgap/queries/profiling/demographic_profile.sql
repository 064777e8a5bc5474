-- uses: age_bands
SELECT age_code, age_band, n_users, round(1000 * n_users / (SELECT count(*) FROM ml1_users)) / 10 AS pct_users, n_women,
       n_ratings, round(1000 * total / n_ratings) / 1000 AS mean_rating
FROM (
    SELECT age_code, count(DISTINCT user_id) AS n_users, count(DISTINCT if(gender = 'F', user_id, NULL)) AS n_women,
           count(rating) AS n_ratings, sum(rating) AS total
    FROM ml1_users LEFT JOIN ml1_ratings USING (user_id) GROUP BY age_code
)
LEFT JOIN age_bands USING (age_code)
