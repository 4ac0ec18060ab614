-- uses: catalog
SELECT 'year' AS "column", count(*) AS rows, count(*) FILTER (WHERE (CASE WHEN year IN (SELECT t FROM missing_tokens) THEN NULL ELSE year END) IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN year IN (SELECT t FROM missing_tokens) THEN NULL ELSE year END) IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(CASE WHEN year IN (SELECT t FROM missing_tokens) THEN NULL ELSE year END, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), $$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$$) AND isfinite(TRY_CAST(regexp_replace(CASE WHEN year IN (SELECT t FROM missing_tokens) THEN NULL ELSE year END, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE))), false)) AS unusable, CAST(1 AS BIGINT) AS position FROM details
UNION ALL SELECT 'score', count(*), count(*) FILTER (WHERE score IS NULL OR isnan(score)), count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score) AND NOT isfinite(score)), 2 FROM details
UNION ALL SELECT 'scored_by', count(*), count(*) FILTER (WHERE scored_by IS NULL OR isnan(scored_by)), count(*) FILTER (WHERE scored_by IS NOT NULL AND NOT isnan(scored_by) AND NOT isfinite(scored_by)), 3 FROM details
UNION ALL SELECT 'rank', count(*), count(*) FILTER (WHERE rank IS NULL OR isnan(rank)), count(*) FILTER (WHERE rank IS NOT NULL AND NOT isnan(rank) AND NOT isfinite(rank)), 4 FROM details
UNION ALL SELECT 'popularity', count(*), count(*) FILTER (WHERE popularity IS NULL OR isnan(popularity)), count(*) FILTER (WHERE popularity IS NOT NULL AND NOT isnan(popularity) AND NOT isfinite(popularity)), 5 FROM details
UNION ALL SELECT 'members', count(*), count(*) FILTER (WHERE members IS NULL OR isnan(members)), count(*) FILTER (WHERE members IS NOT NULL AND NOT isnan(members) AND NOT isfinite(members)), 6 FROM details
UNION ALL SELECT 'favorites', count(*), count(*) FILTER (WHERE favorites IS NULL OR isnan(favorites)), count(*) FILTER (WHERE favorites IS NOT NULL AND NOT isnan(favorites) AND NOT isfinite(favorites)), 7 FROM details
UNION ALL SELECT 'episodes' AS "column", count(*) AS rows, count(*) FILTER (WHERE (CASE WHEN episodes IN (SELECT t FROM missing_tokens) THEN NULL ELSE episodes END) IS NULL) AS missing, count(*) FILTER (WHERE (CASE WHEN episodes IN (SELECT t FROM missing_tokens) THEN NULL ELSE episodes END) IS NOT NULL AND NOT coalesce((regexp_full_match(regexp_replace(CASE WHEN episodes IN (SELECT t FROM missing_tokens) THEN NULL ELSE episodes END, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), $$[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$$) AND isfinite(TRY_CAST(regexp_replace(CASE WHEN episodes IN (SELECT t FROM missing_tokens) THEN NULL ELSE episodes END, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') AS DOUBLE))), false)) AS unusable, CAST(8 AS BIGINT) AS position FROM details
