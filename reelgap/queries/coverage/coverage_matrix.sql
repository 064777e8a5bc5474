-- uses: coverage_crosstab
SELECT decade, cells['1'] AS pct_100_q1, cells['2'] AS pct_100_q2, cells['3'] AS pct_100_q3, cells['4'] AS pct_100_q4
FROM (SELECT decade, map_from_entries(list((bucket, pct_100))) AS cells FROM coverage_crosstab GROUP BY decade)
