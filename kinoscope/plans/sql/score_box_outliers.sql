-- uses: catalog

, sv AS (SELECT score AS v, row_number() OVER (ORDER BY score) AS pos FROM default_view WHERE score IS NOT NULL)
, nn AS (SELECT count(*) AS n FROM sv)
, targets AS (
  SELECT n, k, t, CAST(floor(t) AS BIGINT) AS lo_pos, CAST(ceil(t) AS BIGINT) AS hi_pos
  FROM nn, (VALUES (0, 0.25), (1, 0.5), (2, 0.75)) p(k, prob),
       LATERAL (SELECT least(greatest(n * prob + 0.5, 1.0), CAST(n AS DOUBLE)) AS t)
  WHERE n > 0
)
, q AS (
  SELECT t.n, t.k, lo.v + (t.t - t.lo_pos) * (hi.v - lo.v) AS q
  FROM targets t JOIN sv lo ON lo.pos = t.lo_pos JOIN sv hi ON hi.pos = t.hi_pos
)
, quart AS (
  SELECT n, max(CASE WHEN k = 0 THEN q END) AS q1, max(CASE WHEN k = 1 THEN q END) AS median,
    max(CASE WHEN k = 2 THEN q END) AS q3 FROM q GROUP BY n
)
, box AS (
  SELECT quart.n, q1, median, q3,
    (SELECT min(v) FROM sv WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
    (SELECT max(v) FROM sv WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM quart
)
SELECT d.mal_id, d.title, d.score FROM default_view d, box b
WHERE d.score IS NOT NULL AND (d.score < b.lower_whisker OR d.score > b.upper_whisker)
