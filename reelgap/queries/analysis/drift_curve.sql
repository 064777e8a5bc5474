-- uses: drift_years
SELECT distance, is_canon, count(*) AS n_titles, if(n_titles >= 30, avg(deviation), NULL) AS mean_deviation
FROM drift_years GROUP BY distance, is_canon
