-- uses: validated_metadata
SELECT cert_br, count(*) AS n_titles FROM validated_metadata
WHERE cert_br IS NOT NULL AND class_br IS NULL GROUP BY cert_br
