-- uses: coverage_flags
SELECT axis, decade, bucket, count(*) AS n_titles, n_titles < 30 AS small_sample,
       count(*) FILTER (has_30) AS n_30, count(*) FILTER (has_100) AS n_100,
       round(1000 * n_30 / n_titles) / 10 AS pct_30, round(1000 * n_100 / n_titles) / 10 AS pct_100
FROM (SELECT *, unnest(['vote_band', 'quartile']) AS axis, unnest([vote_band, quartile::VARCHAR]) AS bucket
      FROM coverage_flags)
GROUP BY axis, decade, bucket
