-- uses: coverage_flags
SELECT decade, count(*) AS n_titles, count(*) FILTER (on_top) AS n_top,
       round(1000 * count(*) FILTER (has_30) / n_titles) / 10 AS pct_30_all,
       round(1000 * count(*) FILTER (has_100) / n_titles) / 10 AS pct_100_all,
       round(1000 * count(*) FILTER (has_30 AND on_top) / n_top) / 10 AS pct_30_top,
       round(1000 * count(*) FILTER (has_100 AND on_top) / n_top) / 10 AS pct_100_top
FROM (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY num_votes DESC, title_id) <= 200 AS on_top
      FROM coverage_flags)
GROUP BY decade
