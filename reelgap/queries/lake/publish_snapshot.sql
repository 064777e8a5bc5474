-- uses: built_tables integrity_violations
SELECT min_titles, layer, table_name, published, if(published, row_count, NULL) AS row_count
FROM (
    SELECT *, (SELECT count(*) FROM title_frame) >= min_titles
              AND (SELECT max(violations) FROM integrity_violations WHERE check_no > 1) = 0 AS published
    FROM (SELECT *, unnest([15000, 1]) AS min_titles FROM built_tables)
)
