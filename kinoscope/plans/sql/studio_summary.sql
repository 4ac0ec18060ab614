-- uses: catalog
SELECT primary_studio, count(score) AS count, avg(score) AS avg_score
FROM default_view WHERE primary_studio <> 'Unknown'
GROUP BY primary_studio HAVING count(score) >= 10
