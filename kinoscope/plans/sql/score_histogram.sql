-- uses: catalog

, vals AS (SELECT 'score' AS series, score AS x FROM default_view)
, ranges AS (SELECT series, min(x) AS lo, max(x) AS hi FROM vals WHERE x IS NOT NULL GROUP BY series)
, edges AS (SELECT series, lo, hi, (hi - lo) / 40.0 AS w, CASE WHEN hi > lo THEN 40 ELSE 1 END AS nbins FROM ranges)
, guessed AS (
  SELECT v.series, v.x, e.lo, e.w, e.nbins,
    CASE WHEN e.nbins = 1 THEN 1 ELSE least(greatest(CAST(floor((v.x - e.lo) / e.w) AS BIGINT) + 1, 1), e.nbins) END AS b
  FROM vals v JOIN edges e USING (series) WHERE v.x IS NOT NULL
)
, binned AS (
  SELECT series, CASE WHEN b > 1 AND x < lo + (b - 1) * w THEN b - 1
                      WHEN b < nbins AND x >= lo + b * w THEN b + 1 ELSE b END AS bin
  FROM guessed
)
, counts AS (SELECT series, bin, count(*) AS n FROM binned GROUP BY series, bin)
, skeleton AS (
  SELECT e.series, CAST(g.bin AS BIGINT) AS bin,
    CASE WHEN e.nbins = 1 THEN e.lo ELSE e.lo + (g.bin - 1) * e.w END AS lower,
    CASE WHEN e.nbins = 1 THEN e.hi ELSE e.lo + g.bin * e.w END AS upper
  FROM edges e, LATERAL (SELECT unnest(range(1, e.nbins + 1)) AS bin) g
)
SELECT s.bin, s.lower, s.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM skeleton s LEFT JOIN counts c ON c.series = s.series AND c.bin = s.bin
