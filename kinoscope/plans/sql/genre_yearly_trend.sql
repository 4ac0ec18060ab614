-- uses: catalog
SELECT genre, year_clean, count(*) AS titles, avg(score) AS avg_score,
  avg(count(*)) OVER w AS titles_ma3, avg(avg(score)) OVER w AS avg_score_ma3
FROM (SELECT year_clean, score, unnest(list_distinct(genres_list)) AS genre FROM default_view WHERE year_clean IS NOT NULL) g
GROUP BY genre, year_clean
WINDOW w AS (PARTITION BY genre ORDER BY year_clean ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
