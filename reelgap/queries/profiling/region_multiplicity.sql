-- uses: alias_origin_proxy
SELECT count(*) AS n_titles, round(10 * sum(n_regions) / n_titles) / 10 AS mean_regions,
       count(*) FILTER (n_regions = 1) AS n_one_region, count(*) FILTER (n_regions <= 3) AS n_up_to_three,
       round(1000 * sum(has_us::INTEGER) / n_titles) / 10 AS pct_us,
       round(1000 * sum(has_original::INTEGER) / n_titles) / 10 AS pct_original, median(n_regions) AS median_regions
FROM alias_origin_proxy
