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
, kept AS (SELECT "column" FROM gate WHERE non_null >= threshold)
, long AS (
  SELECT 'score' AS col_x, 'score' AS col_y, score AS x, score AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'scored_by' AS col_y, score AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'members' AS col_y, score AS x, members AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'favorites' AS col_y, score AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'episodes' AS col_y, score AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'rank' AS col_y, score AS x, rank AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'popularity' AS col_y, score AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'watching' AS col_y, score AS x, watching AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'completed' AS col_y, score AS x, completed AS y FROM default_view
  UNION ALL SELECT 'score' AS col_x, 'dropped' AS col_y, score AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'score' AS col_y, scored_by AS x, score AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'scored_by' AS col_y, scored_by AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'members' AS col_y, scored_by AS x, members AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'favorites' AS col_y, scored_by AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'episodes' AS col_y, scored_by AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'rank' AS col_y, scored_by AS x, rank AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'popularity' AS col_y, scored_by AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'watching' AS col_y, scored_by AS x, watching AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'completed' AS col_y, scored_by AS x, completed AS y FROM default_view
  UNION ALL SELECT 'scored_by' AS col_x, 'dropped' AS col_y, scored_by AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'score' AS col_y, members AS x, score AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'scored_by' AS col_y, members AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'members' AS col_y, members AS x, members AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'favorites' AS col_y, members AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'episodes' AS col_y, members AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'rank' AS col_y, members AS x, rank AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'popularity' AS col_y, members AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'watching' AS col_y, members AS x, watching AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'completed' AS col_y, members AS x, completed AS y FROM default_view
  UNION ALL SELECT 'members' AS col_x, 'dropped' AS col_y, members AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'score' AS col_y, favorites AS x, score AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'scored_by' AS col_y, favorites AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'members' AS col_y, favorites AS x, members AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'favorites' AS col_y, favorites AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'episodes' AS col_y, favorites AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'rank' AS col_y, favorites AS x, rank AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'popularity' AS col_y, favorites AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'watching' AS col_y, favorites AS x, watching AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'completed' AS col_y, favorites AS x, completed AS y FROM default_view
  UNION ALL SELECT 'favorites' AS col_x, 'dropped' AS col_y, favorites AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'score' AS col_y, episodes AS x, score AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'scored_by' AS col_y, episodes AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'members' AS col_y, episodes AS x, members AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'favorites' AS col_y, episodes AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'episodes' AS col_y, episodes AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'rank' AS col_y, episodes AS x, rank AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'popularity' AS col_y, episodes AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'watching' AS col_y, episodes AS x, watching AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'completed' AS col_y, episodes AS x, completed AS y FROM default_view
  UNION ALL SELECT 'episodes' AS col_x, 'dropped' AS col_y, episodes AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'score' AS col_y, rank AS x, score AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'scored_by' AS col_y, rank AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'members' AS col_y, rank AS x, members AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'favorites' AS col_y, rank AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'episodes' AS col_y, rank AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'rank' AS col_y, rank AS x, rank AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'popularity' AS col_y, rank AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'watching' AS col_y, rank AS x, watching AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'completed' AS col_y, rank AS x, completed AS y FROM default_view
  UNION ALL SELECT 'rank' AS col_x, 'dropped' AS col_y, rank AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'score' AS col_y, popularity AS x, score AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'scored_by' AS col_y, popularity AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'members' AS col_y, popularity AS x, members AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'favorites' AS col_y, popularity AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'episodes' AS col_y, popularity AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'rank' AS col_y, popularity AS x, rank AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'popularity' AS col_y, popularity AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'watching' AS col_y, popularity AS x, watching AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'completed' AS col_y, popularity AS x, completed AS y FROM default_view
  UNION ALL SELECT 'popularity' AS col_x, 'dropped' AS col_y, popularity AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'score' AS col_y, watching AS x, score AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'scored_by' AS col_y, watching AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'members' AS col_y, watching AS x, members AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'favorites' AS col_y, watching AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'episodes' AS col_y, watching AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'rank' AS col_y, watching AS x, rank AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'popularity' AS col_y, watching AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'watching' AS col_y, watching AS x, watching AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'completed' AS col_y, watching AS x, completed AS y FROM default_view
  UNION ALL SELECT 'watching' AS col_x, 'dropped' AS col_y, watching AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'score' AS col_y, completed AS x, score AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'scored_by' AS col_y, completed AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'members' AS col_y, completed AS x, members AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'favorites' AS col_y, completed AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'episodes' AS col_y, completed AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'rank' AS col_y, completed AS x, rank AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'popularity' AS col_y, completed AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'watching' AS col_y, completed AS x, watching AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'completed' AS col_y, completed AS x, completed AS y FROM default_view
  UNION ALL SELECT 'completed' AS col_x, 'dropped' AS col_y, completed AS x, dropped AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'score' AS col_y, dropped AS x, score AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'scored_by' AS col_y, dropped AS x, scored_by AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'members' AS col_y, dropped AS x, members AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'favorites' AS col_y, dropped AS x, favorites AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'episodes' AS col_y, dropped AS x, episodes AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'rank' AS col_y, dropped AS x, rank AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'popularity' AS col_y, dropped AS x, popularity AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'watching' AS col_y, dropped AS x, watching AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'completed' AS col_y, dropped AS x, completed AS y FROM default_view
  UNION ALL SELECT 'dropped' AS col_x, 'dropped' AS col_y, dropped AS x, dropped AS y FROM default_view
)
, pair_stats AS (
  SELECT col_x, col_y, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
    regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
  FROM long WHERE col_x IN (SELECT "column" FROM kept) AND col_y IN (SELECT "column" FROM kept)
  GROUP BY col_x, col_y
)
SELECT col_x, col_y,
  CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
    CASE WHEN col_x = col_y THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / (sqrt(sxx) * sqrt(syy)))) END END AS r,
  n
FROM pair_stats
WHERE (SELECT count(*) FROM kept) >= 2
