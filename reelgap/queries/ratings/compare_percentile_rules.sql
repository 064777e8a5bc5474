-- uses: average_rank_percentiles
SELECT platform, count(*) AS n_titles, max(abs(pct_average - pct)) AS max_difference,
       avg(abs(pct_average - pct)) AS mean_difference
FROM average_rank_percentiles JOIN normalize_ratings USING (title_id, platform) GROUP BY platform
