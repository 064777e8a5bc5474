-- uses: attach_countries
SELECT count(*) AS n_titles, count(sole_country) AS n_sole, count(origin) - n_sole AS n_coproductions,
       n_titles - count(origin) AS n_without_country, count(nullif(has_us, false)) AS n_with_us
FROM attach_countries
