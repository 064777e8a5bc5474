-- uses: linked_titles
WITH observed (subject, value) AS (
    SELECT 'title_type', title_type FROM imdb_basics
    UNION ALL SELECT 'linked_type', title_type FROM linked_titles LEFT JOIN imdb_basics USING (title_id)
    UNION ALL SELECT 'letterboxd_rating', rating::VARCHAR FROM letterboxd_ratings
    UNION ALL SELECT 'ml1_year', year(make_timestamp(ts * 1000000))::VARCHAR FROM ml1_ratings
)
SELECT subject, coalesce(value, '(missing)') AS value, count(*) AS n_rows,
       round(1000 * n_rows / sum(n_rows) OVER (PARTITION BY subject)) / 10 AS pct
FROM observed GROUP BY 1, 2
