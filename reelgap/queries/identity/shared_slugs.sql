-- uses: best_slug
SELECT slug, title_id, title, year, n_ratings, n_frame_titles
FROM best_slug JOIN title_frame USING (title_id) WHERE n_frame_titles > 1
