-- uses: unconfirmed_titles
SELECT 'find' AS kind, title_id, NULL::BIGINT AS requested_id FROM unconfirmed_titles
UNION SELECT if(tmdb_id IS NULL, 'find', 'movie'), title_id, tmdb_id FROM build_id_bridge
UNION SELECT 'movie', title_id, id_export.tmdb_id FROM id_export JOIN build_id_bridge USING (title_id)
      WHERE match_method = 'conflict' AND id_export.tmdb_id IS NOT NULL
UNION SELECT 'movie', title_id, unnest(string_split(found_ids, ','))::BIGINT FROM latest_lookup_state
      WHERE kind = 'find' AND http_status = 200 AND found_ids <> ''
