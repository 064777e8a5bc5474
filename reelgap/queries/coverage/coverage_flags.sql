-- uses: best_slug
SELECT title_id, decade, quartile, num_votes::BIGINT AS num_votes, vote_band, slug IS NOT NULL AS has_slug,
       in_dump IS TRUE AS in_dump, coalesce(n_ratings, 0) AS n_ratings, (n_ratings >= 1) IS TRUE AS has_1,
       (n_ratings >= 30) IS TRUE AS has_30, (n_ratings >= 100) IS TRUE AS has_100
FROM title_frame JOIN rated_movies USING (title_id, decade) LEFT JOIN best_slug USING (title_id)
