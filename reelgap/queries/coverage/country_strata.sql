-- uses: attach_countries
SELECT country, count(*) AS n_titles, count(sole_country) AS n_sole,
       count(*) FILTER (origin = 'coproduction_us' AND country <> 'US') AS n_with_us,
       n_titles - n_sole - n_with_us AS n_without_us, round(1000 * n_sole / n_titles) / 10 AS pct_sole
FROM title_countries JOIN attach_countries USING (title_id)
GROUP BY country HAVING n_sole >= 30
