-- uses: validated_metadata
SELECT title_id, unnest(payload_lists.countries) AS country
FROM validated_metadata JOIN payload_lists USING (title_id, tmdb_id)
