-- uses: attach_countries
SELECT bucket, count(*) AS n_titles, count(tmdb_id) AS n_validated, count(origin) AS n_country,
       count(sole_country) AS n_one_country, count(cert_br) AS n_cert_br, count(class_br) AS n_class_br,
       count(class_br) FILTER (cert_br_type IN (2, 3)) AS n_class_cinema, count(cert_us) AS n_cert_us,
       count(cert_us) FILTER (cert_br IS NULL) AS n_only_us,
       round(1000 * n_validated / n_titles) / 10 AS pct_validated,
       round(1000 * n_country / n_titles) / 10 AS pct_country,
       round(1000 * n_class_br / n_titles) / 10 AS pct_class_br,
       round(1000 * n_cert_us / n_titles) / 10 AS pct_cert_us
FROM (SELECT *, unnest(['all', decade::VARCHAR]) AS bucket FROM attach_countries)
LEFT JOIN validated_metadata USING (title_id)
GROUP BY bucket
