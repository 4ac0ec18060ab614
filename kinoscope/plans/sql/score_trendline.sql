-- uses: catalog
, pairs AS (SELECT Completion_Ratio AS x, score AS y FROM default_view WHERE Completion_Ratio IS NOT NULL AND score IS NOT NULL)
, fit AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS lo, max(x) AS hi FROM pairs)
, grid AS (SELECT CAST(p AS BIGINT) AS point, lo + p * (hi - lo) / 99.0 AS x, slope, intercept
           FROM fit, (SELECT unnest(range(0, 100)) AS p) g WHERE n >= 2 AND hi > lo AND slope IS NOT NULL AND NOT isnan(slope))
SELECT point, x, slope * x + intercept AS y FROM grid
