-- uses: normalize_ratings
SELECT title_id, platform, rating, n_votes,
       (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER (PARTITION BY platform) AS pct_average
FROM normalize_ratings
WINDOW ascending AS (PARTITION BY platform ORDER BY rating)
