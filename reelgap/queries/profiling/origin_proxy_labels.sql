-- uses: alias_origin_proxy
SELECT origin_proxy, count(*) AS n_titles FROM alias_origin_proxy
WHERE origin_proxy IS NOT NULL GROUP BY origin_proxy ORDER BY n_titles DESC, origin_proxy LIMIT 30
