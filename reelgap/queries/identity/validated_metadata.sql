-- uses: validate_id_bridge pick_certifications extract_payload_lists
SELECT title_id, tmdb_id, imdb_id, vote_average, vote_count, countries, cert_br, cert_br_type, cert_us,
       CASE WHEN regexp_full_match(cert_br, '(?i)l|(e )?livre') THEN 'L'
            WHEN regexp_full_match(cert_br, '(?i)(e )?1[02468]( anos)?') THEN regexp_extract(cert_br, '\d+')
       END AS class_br
FROM validate_id_bridge
JOIN flatten_response_log USING (title_id, tmdb_id)
JOIN pick_certifications USING (title_id, tmdb_id)
JOIN extract_payload_lists USING (title_id, tmdb_id)
WHERE n_valid > 0
