-- uses: last_successes
WITH countries AS (
    SELECT title_id, tmdb_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (SELECT *, json_extract(response, '$.release_dates.results[*]') AS entries FROM last_successes)
), releases AS (
    SELECT title_id, tmdb_id, entry ->> 'iso_3166_1' AS country, entry_no,
           unnest(items) AS item, generate_subscripts(items, 1) AS item_no
    FROM (SELECT *, json_extract(entry, '$.release_dates[*]') AS items FROM countries)
), winners AS (
    SELECT title_id, tmdb_id, country, (item ->> 'type')::INTEGER AS release_type,
           regexp_replace(item ->> 'certification', '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS cert
    FROM releases
    WHERE cert <> ''
    QUALIFY row_number() OVER (
        PARTITION BY title_id, tmdb_id, country
        ORDER BY list_position([3, 2, 4, 5, 6, 1], release_type) NULLS LAST,
                 coalesce(nullif(item ->> 'release_date', ''), '9999'), entry_no, item_no) = 1
)
SELECT title_id, tmdb_id, br.cert AS cert_br, br.release_type AS cert_br_type,
       us.cert AS cert_us, us.release_type AS cert_us_type
FROM last_successes
LEFT JOIN (FROM winners WHERE country = 'BR') br USING (title_id, tmdb_id)
LEFT JOIN (FROM winners WHERE country = 'US') us USING (title_id, tmdb_id)
