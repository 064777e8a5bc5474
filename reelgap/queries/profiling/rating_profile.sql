-- uses: raw_ratings
SELECT source, count(film) AS n_rows, count(DISTINCT rater) AS n_users, count(DISTINCT film) AS n_films,
       count(film) - count(rating) AS n_null_ratings, min(rating)::DOUBLE AS min_rating,
       max(rating)::DOUBLE AS max_rating, round(sum(rating * 1000)::BIGINT / count(rating)) / 1000 AS mean_rating,
       count(*) FILTER (NOT listed) AS n_orphans
FROM (SELECT unnest(['letterboxd', 'ml32', 'ml1']) AS source) LEFT JOIN raw_ratings USING (source) GROUP BY source
