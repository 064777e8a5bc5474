-- uses: build_pair_divergence
SELECT platform_a, platform_b, count(*) AS n_titles, corr(z_a, z_b) AS correlation, stddev_samp(gap_z) AS sd_gap,
       avg(abs(gap_z)) AS mean_abs_gap
FROM build_pair_divergence GROUP BY platform_a, platform_b
