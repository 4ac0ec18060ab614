-- uses: catalog
, gate AS (SELECT 'score' AS "column", count(score) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(1 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'scored_by' AS "column", count(scored_by) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(2 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'members' AS "column", count(members) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(3 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'favorites' AS "column", count(favorites) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(4 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'episodes' AS "column", count(episodes) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(5 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'rank' AS "column", count(rank) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(6 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'popularity' AS "column", count(popularity) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(7 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'watching' AS "column", count(watching) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(8 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'completed' AS "column", count(completed) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(9 AS BIGINT) AS position FROM default_view
  UNION ALL SELECT 'dropped' AS "column", count(dropped) AS non_null, greatest(25, CAST(floor(count(*) * 0.1) AS BIGINT)) AS threshold, CAST(10 AS BIGINT) AS position FROM default_view)
SELECT "column", non_null, threshold, non_null >= threshold AS kept, position FROM gate
