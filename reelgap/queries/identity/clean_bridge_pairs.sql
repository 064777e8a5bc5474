-- uses: id_export
SELECT title_id, slug, min(tmdb_id) AS tmdb_id, count(DISTINCT tmdb_id) AS n_tmdb,
       count(*) OVER (PARTITION BY title_id) > 1 AS slug_ambiguous, count(*) OVER (PARTITION BY slug) > 1 AS slug_shared
FROM (SELECT * REPLACE (lower(slug) AS slug) FROM id_export)
WHERE regexp_full_match(title_id, 'tt\d+') AND slug IS NOT NULL
GROUP BY title_id, slug
