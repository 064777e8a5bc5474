-- uses: build_pair_divergence
SELECT title_id, decade, quartile, gap_z, gap_z - avg(gap_z) OVER (PARTITION BY decade, quartile) AS gap_controlled
FROM build_pair_divergence JOIN title_frame USING (title_id)
WHERE platform_a = 'imdb' AND platform_b = 'letterboxd'
