-- uses: age_band_deviation
SELECT genre, age_code, age_band, count(*) AS n_titles, sum(n_ratings)::BIGINT AS n_ratings,
       avg(deviation) AS mean_deviation
FROM age_band_deviation
JOIN (SELECT title_id, trim(string_split(genres, ',')[1], ' ') AS genre FROM title_frame) USING (title_id)
WHERE genre IS NOT NULL GROUP BY genre, age_code, age_band
QUALIFY min(n_titles) OVER (PARTITION BY genre) >= 30
