-- uses: center_ratings age_bands
WITH leans AS (
    SELECT age_code, avg(deviation) FILTER (user_gender = 'F') AS woman, avg(deviation) FILTER (user_gender = 'M') AS man
    FROM center_ratings WHERE user_gender IN ('F', 'M') GROUP BY user_id, age_code
)
SELECT age_code, age_band, count(woman) AS n_women, count(man) AS n_men, n_women < 30 OR n_men < 30 AS small_sample,
       avg(woman) - avg(man) AS difference, 1.96 * sqrt(var_samp(woman) / n_women + var_samp(man) / n_men) AS ci95
FROM leans LEFT JOIN age_bands USING (age_code) GROUP BY age_code, age_band
