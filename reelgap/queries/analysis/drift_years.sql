-- The well-rated years of each title, counted from its release.
-- uses: rating_drift
SELECT title_id, rating_year - year AS distance, quartile = 4 AS is_canon, deviation
FROM rating_drift JOIN title_frame USING (title_id) WHERE n_ratings >= 30 AND rating_year >= year
