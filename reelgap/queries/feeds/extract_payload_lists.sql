-- uses: payload_lists
SELECT title_id, tmdb_id,
       coalesce(list_aggregate(COLUMNS('genres|keywords|countr|companies|languages'), 'string_agg', '|'), ''),
       directors[1] AS director,
       coalesce(list_aggregate(COLUMNS('directors|lead_cast'), 'string_agg', '|'), '')
FROM payload_lists
