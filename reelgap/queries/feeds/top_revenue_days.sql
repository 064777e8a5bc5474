-- uses: read_box_office
SELECT * EXCLUDE (is_good) FROM read_box_office WHERE is_good
ORDER BY revenue DESC NULLS LAST, file_name, line_no LIMIT 3
