-- The id export without its unknown values, and with numeric catalogue ids.
SELECT CASE WHEN imdb NOT LIKE '<http://graph.example/.well-known/genid/%' THEN nullif(imdb, '') END AS title_id,
       CASE WHEN lb NOT LIKE '<http://graph.example/.well-known/genid/%' THEN nullif(lb, '') END AS slug,
       TRY_CAST(coalesce(nullif(regexp_extract(tmdb, '^(\d+)(-|$)', 1), ''),
                         regexp_extract(tmdb, 'catalog\.example/movie/(\d+)', 1)) AS BIGINT) AS tmdb_id
FROM wikidata_ids
