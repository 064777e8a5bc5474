-- uses: center_ratings
SELECT count(DISTINCT (title_id, age_code, user_gender)) AS n_cells, count(*) AS n_ratings,
       count(DISTINCT title_id) AS n_titles,
       round(1000 * n_titles / (SELECT nullif(count(*), 0) FROM title_frame)) / 10 AS pct_frame
FROM center_ratings
