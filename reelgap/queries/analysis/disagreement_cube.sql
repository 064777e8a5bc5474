-- uses: build_pair_divergence attach_countries title_traits
SELECT platform_a, platform_b, by_decade AS decade, by_origin AS origin, genre,
       count(*) AS n_titles, avg(gap_z) AS mean_gap, stddev_samp(gap_z) AS sd_gap
FROM build_pair_divergence JOIN attach_countries USING (title_id) JOIN title_traits USING (title_id),
     unnest(['(all)', decade::VARCHAR]) AS decades (by_decade),
     unnest(['(all)', coalesce(origin, 'unknown')]) AS origins (by_origin),
     unnest(['(all)'] || if(genre_list = [], ['unknown'], genre_list)) AS genres (genre)
GROUP BY platform_a, platform_b, by_decade, by_origin, genre HAVING n_titles >= 30
