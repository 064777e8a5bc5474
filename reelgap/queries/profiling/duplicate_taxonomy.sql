-- uses: id_export
WITH keys (key_name, key, n, repeat_kind) AS (
    SELECT 'title_id', title_id, count(*), ['same', 'id', 'slug', 'slug_and_id'][
               1 + (count(DISTINCT tmdb_id) > 1)::INTEGER + 2 * (count(DISTINCT slug) > 1)::INTEGER]
    FROM id_export GROUP BY title_id
    UNION ALL
    SELECT 'slug', slug, count(*), if(count(DISTINCT title_id) > 1, 'title', 'same') FROM id_export GROUP BY slug
)
SELECT key_name, repeat_kind, count(*) AS n_keys, sum(n)::BIGINT AS n_rows, min(key) AS example
FROM keys WHERE key IS NOT NULL AND n > 1 GROUP BY key_name, repeat_kind
