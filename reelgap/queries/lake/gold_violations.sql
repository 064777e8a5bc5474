-- Violations of the checks on the gold rating tables.
-- uses: build_pair_divergence rating_drift age_gradient
SELECT 22 AS check_no, count(*) AS violations FROM normalize_ratings
WHERE (n_votes >= 30 AND isfinite(z) AND pct BETWEEN 0 AND 1) IS NOT TRUE
UNION ALL
SELECT unnest([23, 24]), unnest([
           2 * count(*) - count(DISTINCT (title_id, platform_a, platform_b))
               - count(*) FILTER (platform_a < platform_b),
           count(*) FILTER (abs(z_a + gap_z - z_b) > 1e-9)])
FROM build_pair_divergence
UNION ALL SELECT 25, count(*) FROM rating_drift WHERE NOT (n_ratings >= 1 AND rating_year BETWEEN 1995 AND 2023)
UNION ALL SELECT 26, abs((SELECT count(*) FROM age_bands) - count(*)) FROM age_gradient
