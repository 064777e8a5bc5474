-- uses: controlled_gap title_traits
SELECT genre, runtime_bin, count(*) AS n_titles, avg(gap_controlled) AS mean_gap,
       1.96 * stddev_samp(gap_controlled) / sqrt(n_titles) AS ci95
FROM controlled_gap JOIN (SELECT *, unnest(genre_list) AS genre FROM title_traits) USING (title_id)
WHERE runtime_bin IS NOT NULL GROUP BY genre, runtime_bin HAVING n_titles >= 30
