-- uses: coverage_flags
SELECT if(has_slug, 'not_in_dump', 'no_slug') AS lost_at,
       (row_number() OVER (PARTITION BY has_slug ORDER BY num_votes DESC, title_id))::INTEGER AS place,
       title_id, title, year, num_votes, slug
FROM coverage_flags JOIN title_frame USING (title_id) LEFT JOIN best_slug USING (title_id)
WHERE NOT coverage_flags.in_dump
QUALIFY place <= 15
