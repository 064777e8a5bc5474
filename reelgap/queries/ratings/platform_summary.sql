-- uses: normalize_ratings
SELECT platform, count(*) AS n_titles, round(1000 * count(*) / (SELECT count(*) FROM title_frame)) / 10 AS pct_frame,
       avg(fact.rating) AS mean_rating, stddev_samp(fact.rating) AS sd_rating, median(fact.n_votes) AS median_votes,
       count(*) FILTER (fact.n_votes < 30) AS n_below_30, scale_min, scale_max, min(z) AS z_min, max(z) AS z_max
FROM build_ratings_fact fact LEFT JOIN normalize_ratings USING (title_id, platform)
GROUP BY platform, scale_min, scale_max
