-- Violations of the checks on the two facts.
-- uses: build_ratings_fact demographic_fact
SELECT unnest([12, 13, 14, 15, 16, 17, 18]) AS check_no, unnest([
           count(*) FILTER (year IS NULL),
           count(*) - count(DISTINCT (title_id, platform)),
           count(*) FILTER (platform NOT SIMILAR TO 'imdb|letterboxd|ml32|tmdb'),
           count(*) FILTER ((rating BETWEEN scale_min AND scale_max) IS NOT TRUE),
           count(*) FILTER ((n_votes >= 1) IS NOT TRUE),
           count(*) FILTER (collected_on IS NULL OR measure_kind <> 'cumulative'),
           abs(count(*) FILTER (platform = 'imdb') - (SELECT count(*) FROM title_frame))]) AS violations
FROM build_ratings_fact LEFT JOIN title_frame USING (title_id)
UNION ALL
SELECT unnest([19, 20, 21]), unnest([
           count(*) - count(DISTINCT (title_id, age_code, user_gender)),
           count(*) FILTER (NOT (mean_rating BETWEEN 1 AND 5 AND n_ratings >= 1 AND measure_kind = 'window')),
           coalesce(abs(sum(n_ratings)::BIGINT - (SELECT count(*) FROM center_ratings)), 0)])
FROM demographic_fact
