-- uses: flatten_response_log pick_certifications payload_lists
SELECT count(*) AS n_records, count(*) FILTER (imdb_id = title_id) AS n_matching,
       count(*) FILTER (imdb_id <> title_id) AS n_other_film, count(*) - count(imdb_id) AS n_no_identity,
       count(cert_br) AS n_cert_br, count(cert_us) AS n_cert_us, count(*) FILTER (len(countries) > 0) AS n_country
FROM flatten_response_log
JOIN pick_certifications USING (title_id, tmdb_id)
JOIN payload_lists USING (title_id, tmdb_id)
