-- uses: id_conflicts validate_id_bridge
SELECT id_conflicts.*, tmdb_id AS final_id,
       if(n_valid = 0, 'neither',
          CASE tmdb_id WHEN primary_id THEN 'primary' WHEN secondary_id THEN 'secondary' ELSE 'other' END) AS verdict
FROM id_conflicts JOIN validate_id_bridge USING (title_id)
