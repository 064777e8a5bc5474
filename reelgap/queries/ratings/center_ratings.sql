-- uses: primary_links title_frame
SELECT title_id, user_id, age_code, gender AS user_gender, rating,
       avg(rating) OVER (PARTITION BY title_id) AS title_mean, rating - title_mean AS deviation
FROM ml1_ratings JOIN ml1_users USING (user_id) JOIN primary_links USING (movie_id)
SEMI JOIN title_frame USING (title_id)
