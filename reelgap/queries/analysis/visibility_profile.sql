-- uses: title_visibility attach_countries
SELECT 'cell' AS grain, decade || '-' || quartile AS bucket, count(*) AS n_titles,
       median(visibility) AS median_visibility
FROM title_visibility JOIN title_frame USING (title_id) GROUP BY bucket
UNION ALL
SELECT 'origin', coalesce(sole_country, 'coproduction') AS bucket, count(*), median(visibility)
FROM title_visibility JOIN attach_countries USING (title_id)
WHERE n_countries > 0 GROUP BY bucket HAVING count(*) >= 100
