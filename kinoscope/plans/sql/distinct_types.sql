-- uses: catalog
SELECT type, CAST(row_number() OVER (ORDER BY type) AS BIGINT) AS position
FROM (SELECT DISTINCT type FROM enriched WHERE type IS NOT NULL) t
