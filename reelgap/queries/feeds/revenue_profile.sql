-- uses: read_box_office
SELECT min(show_date) AS first_date, max(show_date) AS last_date, count(DISTINCT entry_id) AS n_ids,
       count(DISTINCT title) AS n_titles, sum(revenue)::DOUBLE AS total_revenue
FROM read_box_office
