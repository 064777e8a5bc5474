-- uses: build_pair_divergence
WITH placed AS (FROM build_pair_divergence JOIN title_frame USING (title_id))
SELECT scope, platform_a, platform_b, decade, count(*) AS n_titles, stddev_samp(gap_z) AS sd_gap
FROM (SELECT 'all' AS scope, * FROM placed UNION ALL SELECT 'canon', * FROM placed WHERE quartile = 4)
GROUP BY scope, platform_a, platform_b, decade HAVING n_titles >= 30
