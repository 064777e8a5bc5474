-- uses: center_ratings age_bands
SELECT title_id, age_code, user_gender, age_band, count(*) AS n_ratings, avg(rating) AS mean_rating,
       DATE '2003-02-28' AS collected_on, 'window' AS measure_kind
FROM center_ratings LEFT JOIN age_bands USING (age_code) GROUP BY title_id, age_code, user_gender, age_band
