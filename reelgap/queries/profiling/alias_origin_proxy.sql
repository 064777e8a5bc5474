-- uses: movie_aliases
SELECT title_id, count(DISTINCT region_code) AS n_regions, count(*) FILTER (region_code = 'US') > 0 AS has_us,
       count(*) FILTER (is_original = 1) > 0 AS has_original,
       count(DISTINCT region_code) FILTER (keeps_title) AS n_matching,
       coalesce(string_agg(DISTINCT region_code, ',' ORDER BY region_code) FILTER (keeps_title), '')
           AS matching_regions,
       CASE n_matching WHEN 0 THEN NULL WHEN 1 THEN matching_regions ELSE 'ambiguous: ' || n_matching END
           AS origin_proxy
FROM movie_aliases GROUP BY title_id
