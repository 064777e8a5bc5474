-- uses: build_ratings_fact
SELECT title_id, platform, rating, n_votes,
       (rating - avg(rating) OVER peers) / nullif(stddev_samp(rating) OVER peers, 0) AS z,
       percent_rank() OVER (peers ORDER BY rating) AS pct
FROM build_ratings_fact WHERE n_votes >= 30 AND rating IS NOT NULL
WINDOW peers AS (PARTITION BY platform)
