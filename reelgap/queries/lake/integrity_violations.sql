-- The violations of all 26 checks.
-- uses: dimension_violations fact_violations gold_violations
FROM dimension_violations UNION ALL FROM fact_violations UNION ALL FROM gold_violations
