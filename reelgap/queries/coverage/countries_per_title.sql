-- uses: attach_countries
SELECT n_countries, count(*) AS n_titles, round(1000 * n_titles / sum(n_titles) OVER ()) / 10 AS pct
FROM attach_countries SEMI JOIN validated_metadata USING (title_id) GROUP BY n_countries
