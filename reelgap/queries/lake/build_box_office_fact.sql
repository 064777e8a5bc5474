-- uses: read_box_office title_frame
WITH entries AS (
    SELECT DISTINCT entry_id, show_date, title AS name, revenue, theaters, distributor FROM read_box_office WHERE is_good
), attributed AS (
    SELECT entries.*, first(title_id ORDER BY year DESC, num_votes DESC, title_id) AS title_id
    FROM entries JOIN title_frame ON lower(title) = lower(name) AND year <= year(show_date)
    JOIN imdb_ratings USING (title_id) GROUP BY ALL
)
SELECT title_id, count(*) AS n_entries, min(show_date) AS first_date, max(show_date) AS last_date,
       TRY_CAST(sum(revenue) AS BIGINT) AS total_revenue, max(theaters) AS max_theaters
FROM attributed GROUP BY title_id
