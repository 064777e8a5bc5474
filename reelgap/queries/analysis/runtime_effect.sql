-- uses: controlled_gap title_traits
SELECT runtime_bin, measure, count(*) AS n_titles, avg(gap) AS mean_gap,
       1.96 * stddev_samp(gap) / sqrt(n_titles) AS ci95
FROM (SELECT title_id, unnest(['raw', 'controlled']) AS measure, unnest([gap_z, gap_controlled]) AS gap
      FROM controlled_gap)
JOIN title_traits USING (title_id)
WHERE runtime_bin IS NOT NULL GROUP BY runtime_bin, measure
