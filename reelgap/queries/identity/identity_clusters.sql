-- uses: id_export linked_titles
WITH RECURSIVE holdings AS (
    SELECT title_id, unnest(['s' || lower(slug), 'c' || tmdb_id, title_id]) AS node
    FROM id_export WHERE regexp_full_match(title_id, 'tt\d+')
    UNION SELECT title_id, unnest(['c' || tmdb_id, title_id]) FROM linked_titles WHERE title_id IS NOT NULL
), steps AS (
    SELECT title_id AS here, node AS there FROM holdings WHERE node IS NOT NULL
    UNION SELECT node, title_id FROM holdings WHERE node IS NOT NULL
), reach AS (
    SELECT title_id, title_id AS node FROM holdings
    UNION SELECT title_id, there FROM reach JOIN steps ON here = node
)
SELECT title_id, min(node) FILTER (node LIKE 't%') AS cluster_id, count(*) FILTER (node LIKE 't%') AS n_titles,
       count(*) FILTER (node LIKE 's%') AS n_slugs, count(*) FILTER (node LIKE 'c%') AS n_catalog_ids
FROM reach GROUP BY title_id
