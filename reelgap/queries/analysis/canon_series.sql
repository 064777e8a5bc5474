-- uses: normalize_ratings
SELECT decade, platform, count(*) AS n_titles, avg(rating) AS mean_rating, avg(z) AS mean_z
FROM normalize_ratings JOIN title_frame USING (title_id) WHERE quartile = 4 GROUP BY decade, platform
