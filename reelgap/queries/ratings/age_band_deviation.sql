-- uses: center_ratings age_bands
SELECT title_id, age_code, age_band, count(*) AS n_ratings, avg(rating) AS mean_rating, title_mean,
       mean_rating - title_mean AS deviation
FROM center_ratings LEFT JOIN age_bands USING (age_code) GROUP BY title_id, age_code, age_band, title_mean
