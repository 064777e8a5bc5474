-- uses: validated_metadata
SELECT class_br, replace(class_br, 'L', '0')::INTEGER AS min_age, count(*) AS n_titles,
       count(*) FILTER (cert_br_type IN (2, 3)) AS n_cinema,
       round(1000 * n_titles / sum(n_titles) OVER ()) / 10 AS pct_classified
FROM validated_metadata WHERE class_br IS NOT NULL GROUP BY class_br
