-- uses: primary_links best_slug
SELECT title_id, coalesce(link.tmdb_id, chosen.tmdb_id) AS tmdb_id, slug,
       CASE WHEN link.tmdb_id IS NULL THEN if(chosen.tmdb_id IS NULL, 'none', 'secondary')
            WHEN chosen.tmdb_id IS NULL THEN 'primary'
            ELSE if(link.tmdb_id = chosen.tmdb_id, 'both', 'conflict') END AS match_method,
       slug_ambiguous IS TRUE AS slug_ambiguous, slug_shared IS TRUE AS slug_shared
FROM title_frame LEFT JOIN primary_links link USING (title_id) LEFT JOIN best_slug chosen USING (title_id)
