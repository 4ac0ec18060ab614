-- uses: catalog
SELECT score_min, score_max, year_min, year_max FROM bounds
