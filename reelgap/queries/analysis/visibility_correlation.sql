-- uses: title_visibility
SELECT decade, count(*) AS n_titles, nullif(corr(ln(votes_imdb), ln(votes_letterboxd)), 'NaN') AS correlation
FROM title_visibility JOIN title_frame USING (title_id) WHERE votes_letterboxd > 0 GROUP BY decade
