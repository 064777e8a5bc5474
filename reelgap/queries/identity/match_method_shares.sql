-- uses: validate_id_bridge
SELECT match_method, count(*) AS n_titles, round(1000 * n_titles / sum(n_titles) OVER ()) / 10 AS pct
FROM validate_id_bridge GROUP BY match_method
