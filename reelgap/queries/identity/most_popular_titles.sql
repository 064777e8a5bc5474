-- uses: title_frame
SELECT * FROM title_frame ORDER BY popularity_pct DESC, title_id LIMIT 5
