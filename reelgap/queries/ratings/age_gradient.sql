-- uses: center_ratings age_bands
SELECT age_code, age_band, count(*) AS n_ratings, count(DISTINCT title_id) AS n_titles,
       round(1000 * sum(rating) / count(*)) / 1000 AS mean_rating,
       round(round(1000 * avg(deviation), 9)) / 1000 AS mean_deviation,
       round(round(1000 * avg(deviation) FILTER (user_gender = 'F'), 9)) / 1000 AS deviation_f,
       round(round(1000 * avg(deviation) FILTER (user_gender = 'M'), 9)) / 1000 AS deviation_m
FROM center_ratings LEFT JOIN age_bands USING (age_code) GROUP BY age_code, age_band
