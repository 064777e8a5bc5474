-- What approx_distinct_raters estimates.
-- uses: best_slug primary_links
SELECT platform, coalesce(decade::VARCHAR, 'all') AS decade, coalesce(quartile::VARCHAR, 'all') AS quartile,
       count(*) AS n_ratings, count(DISTINCT rater) AS n_raters
FROM (SELECT 'letterboxd' AS platform, title_id, user_name AS rater
      FROM best_slug JOIN letterboxd_ratings ON film_id = slug
      UNION ALL SELECT 'ml32', title_id, user_id::VARCHAR FROM primary_links JOIN ml32_ratings USING (movie_id))
JOIN title_frame USING (title_id)
GROUP BY platform, CUBE (title_frame.decade, title_frame.quartile)
