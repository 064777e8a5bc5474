-- uses: title_visibility
SELECT n_platforms, count(*) AS n_titles FROM title_visibility GROUP BY n_platforms
