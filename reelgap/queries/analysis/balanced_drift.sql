-- uses: drift_years
SELECT distance, is_canon, count(*) AS n_titles, avg(deviation) AS mean_deviation
FROM (FROM drift_years QUALIFY list_has_all(list(distance) OVER (PARTITION BY title_id), range(11)))
WHERE distance <= 10 GROUP BY distance, is_canon
