-- uses: catalog
, pairs AS (SELECT members AS x, score AS y FROM default_view WHERE members IS NOT NULL AND score IS NOT NULL AND members > 0)
, fit AS (SELECT count(*) AS n, regr_slope(y, log10(x)) AS slope, regr_intercept(y, log10(x)) AS intercept, min(x) AS lo, max(x) AS hi FROM pairs)
, grid AS (SELECT CAST(p AS BIGINT) AS point, lo * pow(hi / lo, p / 99.0) AS x, slope, intercept
           FROM fit, (SELECT unnest(range(0, 100)) AS p) g WHERE n >= 2 AND hi > lo AND slope IS NOT NULL AND NOT isnan(slope))
SELECT point, x, slope * log10(x) + intercept AS y FROM grid
