-- uses: coverage_flags
SELECT grain, bucket, count(*) AS n_titles, count(*) FILTER (has_slug) AS n_slug, count(*) FILTER (in_dump) AS n_dump,
       count(*) FILTER (has_1) AS n_1, count(*) FILTER (has_30) AS n_30, count(*) FILTER (has_100) AS n_100,
       round(1000 * n_slug / n_titles) / 10 AS pct_slug, round(1000 * n_dump / n_titles) / 10 AS pct_dump,
       round(1000 * n_30 / n_titles) / 10 AS pct_30, round(1000 * n_100 / n_titles) / 10 AS pct_100
FROM (SELECT *, unnest(['total', 'decade', 'vote_band']) AS grain, unnest(['all', decade::VARCHAR, vote_band]) AS bucket
      FROM coverage_flags)
GROUP BY grain, bucket
