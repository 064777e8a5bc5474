-- uses: id_export linked_titles
WITH keys (key_name, parts) AS (
    SELECT unnest(['export_title', 'export_slug', 'export_pair']), unnest([[title_id], [slug], [title_id, slug]])
    FROM id_export
    UNION ALL SELECT 'link_title', [title_id] FROM linked_titles
    UNION ALL SELECT 'film', [film_id] FROM letterboxd_films
), described AS (
    SELECT *, [lower(part) FOR part IN parts] AS folded, len(parts) = 2 OR parts[1] IS NOT NULL AS counts FROM keys
)
SELECT key_name, count(parts) AS n_rows, count(*) FILTER (list_count(parts) < len(parts)) AS n_null,
       count(DISTINCT parts) FILTER (counts) AS n_distinct, count(DISTINCT folded) FILTER (counts) AS n_distinct_lower,
       if(key_name LIKE '%title', count(*) FILTER (NOT regexp_full_match(parts[1], 'tt\d+')), NULL) AS n_malformed
FROM (SELECT unnest(['export_title', 'export_slug', 'export_pair', 'link_title', 'film']) AS key_name)
LEFT JOIN described USING (key_name) GROUP BY key_name
