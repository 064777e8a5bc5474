-- The layer and number of rows of each table that a snapshot holds.
-- uses: attach_countries demographic_fact build_pair_divergence rating_drift age_band_deviation age_gradient
-- uses: build_coverage_reports coverage_crosstab most_voted_coverage build_metadata_reports top_countries
-- uses: certification_distribution arbitrate_id_conflicts
SELECT 'silver' AS layer, 'attach_countries' AS table_name, count(*) AS row_count FROM attach_countries
UNION ALL SELECT 'silver', 'title_countries', count(*) FROM title_countries
UNION ALL SELECT 'silver', 'validate_id_bridge', count(*) FROM validate_id_bridge
UNION ALL SELECT 'silver', 'validated_metadata', count(*) FROM validated_metadata
UNION ALL SELECT 'silver', 'build_ratings_fact', count(*) FROM build_ratings_fact
UNION ALL SELECT 'silver', 'demographic_fact', count(*) FROM demographic_fact
UNION ALL SELECT 'gold', 'normalize_ratings', count(*) FROM normalize_ratings
UNION ALL SELECT 'gold', 'build_pair_divergence', count(*) FROM build_pair_divergence
UNION ALL SELECT 'gold', 'rating_drift', count(*) FROM rating_drift
UNION ALL SELECT 'gold', 'age_band_deviation', count(*) FROM age_band_deviation
UNION ALL SELECT 'gold', 'age_gradient', count(*) FROM age_gradient
UNION ALL SELECT 'gold', 'build_coverage_reports', count(*) FROM build_coverage_reports
UNION ALL SELECT 'gold', 'coverage_crosstab', count(*) FROM coverage_crosstab
UNION ALL SELECT 'gold', 'most_voted_coverage', count(*) FROM most_voted_coverage
UNION ALL SELECT 'gold', 'build_metadata_reports', count(*) FROM build_metadata_reports
UNION ALL SELECT 'gold', 'top_countries', count(*) FROM top_countries
UNION ALL SELECT 'gold', 'certification_distribution', count(*) FROM certification_distribution
UNION ALL SELECT 'gold', 'arbitrate_id_conflicts', count(*) FROM arbitrate_id_conflicts
