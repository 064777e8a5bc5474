-- uses: age_band_deviation
SELECT genre, age_code, age_band, count(DISTINCT title_id) AS n_titles, sum(n_ratings)::BIGINT AS n_ratings,
       avg(deviation) AS mean_deviation
FROM age_band_deviation
JOIN (SELECT title_id, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM title_frame) USING (title_id)
WHERE n_ratings >= 10 GROUP BY genre, age_code, age_band
QUALIFY min(n_titles) OVER (PARTITION BY genre) >= 50
