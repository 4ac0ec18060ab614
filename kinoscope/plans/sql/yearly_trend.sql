-- uses: catalog
SELECT year_clean, count(*) AS count, avg(score) AS avg_score,
  avg(count(*)) OVER w AS count_ma3, avg(avg(score)) OVER w AS avg_score_ma3
FROM default_view
WHERE year_clean IS NOT NULL
GROUP BY year_clean
WINDOW w AS (ORDER BY year_clean ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
