-- uses: platform_pairs
SELECT *, (rating_a - avg(rating_a) OVER pair) / nullif(stddev_samp(rating_a) OVER pair, 0) AS z_a,
       (rating_b - avg(rating_b) OVER pair) / nullif(stddev_samp(rating_b) OVER pair, 0) AS z_b,
       percent_rank() OVER (pair ORDER BY rating_a) AS pct_a, percent_rank() OVER (pair ORDER BY rating_b) AS pct_b,
       z_b - z_a AS gap_z, pct_b - pct_a AS gap_pct
FROM platform_pairs
WINDOW pair AS (PARTITION BY platform_a, platform_b)
