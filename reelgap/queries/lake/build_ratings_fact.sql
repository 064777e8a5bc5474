-- uses: validated_metadata
WITH ratings AS (
    SELECT title_id, 'imdb' AS platform, average_rating::DOUBLE AS rating, num_votes::BIGINT AS n_votes
    FROM imdb_ratings
    UNION ALL SELECT title_id, 'tmdb', vote_average, vote_count FROM validated_metadata WHERE vote_count > 0
    UNION ALL SELECT title_id, 'letterboxd', sum(rating * 10)::BIGINT / nullif(10 * count(rating), 0), count(*)
              FROM best_slug JOIN letterboxd_ratings ON film_id = slug GROUP BY title_id
    UNION ALL SELECT title_id, 'ml32', sum(rating * 10)::BIGINT / nullif(10 * count(rating), 0), count(*)
              FROM primary_links JOIN ml32_ratings USING (movie_id) GROUP BY title_id
), platforms (platform, scale_min, scale_max, collected_on) AS (
    VALUES ('imdb', 1, 10, '2026-09-13'), ('tmdb', 0, 10, '2026-09-13'),
           ('letterboxd', 0.5, 5, '2023-10-10'), ('ml32', 0.5, 5, '2023-10-13')
)
SELECT title_id, platform, rating, scale_min::DOUBLE AS scale_min, scale_max::DOUBLE AS scale_max, n_votes,
       collected_on::DATE AS collected_on, 'cumulative' AS measure_kind
FROM ratings JOIN platforms USING (platform) SEMI JOIN title_frame USING (title_id)
