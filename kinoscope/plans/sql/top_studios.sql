-- uses: catalog
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, primary_studio) AS BIGINT) AS rank, primary_studio, count, avg_score
FROM (SELECT primary_studio, count(score) AS count, avg(score) AS avg_score FROM default_view
      WHERE primary_studio <> 'Unknown' GROUP BY primary_studio HAVING count(score) >= 10) s
ORDER BY avg_score DESC, primary_studio LIMIT 12
