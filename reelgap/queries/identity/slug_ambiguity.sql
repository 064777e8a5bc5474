-- uses: best_slug
SELECT scope, count(slug) AS n_pairs, count(DISTINCT title_id) AS n_titles,
       count(DISTINCT if(slug_ambiguous, title_id, NULL)) AS n_ambiguous_titles,
       count(nullif(slug_ambiguous, false)) AS n_ambiguous_pairs, count(nullif(slug_shared, false)) AS n_shared_pairs,
       count(nullif(n_tmdb > 1, false)) AS n_pairs_with_several_ids
FROM (SELECT unnest(['export', 'frame']) AS scope)
LEFT JOIN (SELECT 'export' AS scope, * FROM clean_bridge_pairs
           UNION ALL BY NAME SELECT 'frame' AS scope, * FROM best_slug) USING (scope)
GROUP BY scope
