-- uses: catalog
SELECT 'score' AS "column", avg(CASE WHEN score IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS missing_pct, CAST(1 AS BIGINT) AS position FROM enriched
UNION ALL SELECT 'year', avg(CASE WHEN year IS NULL THEN 1.0 ELSE 0.0 END) * 100, 2 FROM enriched
UNION ALL SELECT 'year_clean', avg(CASE WHEN year_clean IS NULL THEN 1.0 ELSE 0.0 END) * 100, 3 FROM enriched
UNION ALL SELECT 'episodes', avg(CASE WHEN episodes IS NULL THEN 1.0 ELSE 0.0 END) * 100, 4 FROM enriched
UNION ALL SELECT 'members', avg(CASE WHEN members IS NULL THEN 1.0 ELSE 0.0 END) * 100, 5 FROM enriched
UNION ALL SELECT 'favorites', avg(CASE WHEN favorites IS NULL THEN 1.0 ELSE 0.0 END) * 100, 6 FROM enriched
