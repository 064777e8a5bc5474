-- uses: controlled_gap attach_countries
SELECT origin, count(*) AS n_titles, avg(gap_controlled) AS mean_gap, stddev_samp(gap_controlled) AS sd_gap,
       1.96 * sd_gap / sqrt(n_titles) AS ci95
FROM controlled_gap JOIN attach_countries USING (title_id)
WHERE origin IS NOT NULL GROUP BY origin HAVING n_titles >= 100
