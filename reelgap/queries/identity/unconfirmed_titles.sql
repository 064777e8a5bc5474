-- uses: audit_title_identity
SELECT title_id, tmdb_id, match_method
FROM build_id_bridge JOIN audit_title_identity USING (title_id, match_method) WHERE NOT confirmed
