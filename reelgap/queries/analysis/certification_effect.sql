-- uses: controlled_gap
SELECT class_br, count(*) AS n_titles, n_titles < 30 AS small_sample, avg(gap_controlled) AS mean_gap,
       1.96 * stddev_samp(gap_controlled) / sqrt(n_titles) AS ci95
FROM controlled_gap JOIN validated_metadata USING (title_id) WHERE class_br IS NOT NULL GROUP BY class_br
