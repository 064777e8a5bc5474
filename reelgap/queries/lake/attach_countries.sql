-- uses: title_countries
SELECT title_id, year, decade, popularity_pct, count(country) AS n_countries,
       if(n_countries = 1, any_value(country), NULL) AS sole_country, count(*) FILTER (country = 'US') > 0 AS has_us,
       if(n_countries > 1, if(has_us, 'coproduction_us', 'coproduction_other'), sole_country) AS origin
FROM title_frame LEFT JOIN title_countries USING (title_id)
GROUP BY title_id, year, decade, popularity_pct
