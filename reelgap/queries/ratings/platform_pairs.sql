-- uses: normalize_ratings
SELECT title_id, a.platform AS platform_a, b.platform AS platform_b, a.rating AS rating_a, b.rating AS rating_b,
       a.n_votes AS n_votes_a, b.n_votes AS n_votes_b
FROM normalize_ratings a JOIN normalize_ratings b USING (title_id) WHERE a.platform < b.platform
