-- uses: attach_countries
SELECT country, count(*) AS n_titles, count(sole_country) AS n_sole,
       round(1000 * count(*) / (SELECT count(*) FROM title_frame)) / 10 AS pct_frame
FROM title_countries JOIN attach_countries USING (title_id)
GROUP BY country ORDER BY n_titles DESC, country LIMIT 20
