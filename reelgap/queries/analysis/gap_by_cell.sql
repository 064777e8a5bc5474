-- uses: controlled_gap
SELECT decade, quartile, count(*) AS n_titles, avg(gap_z) AS mean_gap
FROM controlled_gap GROUP BY decade, quartile HAVING n_titles >= 30
