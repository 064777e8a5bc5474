-- uses: raw_ratings rated_movies
WITH findings (rule, broken) AS (
    SELECT source || '_repeat', row_number() OVER (PARTITION BY source, rater, film) > 1 FROM raw_ratings
    UNION ALL SELECT 'ml32_no_link', NOT listed FROM raw_ratings WHERE source = 'ml32'
    UNION ALL SELECT 'letterboxd_no_film', NOT listed FROM raw_ratings WHERE source = 'letterboxd'
    UNION ALL SELECT 'ml1_no_user', user_id NOT IN (SELECT user_id FROM ml1_users) FROM ml1_ratings
    UNION ALL SELECT 'imdb_no_title', title_id NOT IN (SELECT title_id FROM imdb_basics) FROM imdb_ratings
    UNION ALL SELECT 'letterboxd_bad_rating', (rating BETWEEN 0.5 AND 5) IS NOT TRUE FROM letterboxd_ratings
    UNION ALL SELECT unnest(['no_year', 'early_year', 'future_year', 'adult']),
                     unnest([start_year IS NULL, start_year < 1920, start_year > 2026, is_adult = 1])
              FROM rated_movies WHERE num_votes >= 1000
), rules (rule) AS (
    SELECT unnest(['ml32_repeat', 'ml1_repeat', 'letterboxd_repeat', 'ml32_no_link', 'ml1_no_user',
                   'letterboxd_no_film', 'imdb_no_title', 'letterboxd_bad_rating',
                   'no_year', 'early_year', 'future_year', 'adult'])
)
SELECT rule, count(findings.rule) AS n_checked, count(*) FILTER (broken) AS violations
FROM rules LEFT JOIN findings USING (rule) GROUP BY rule
