-- uses: catalog
SELECT year_clean, coalesce(type, 'Unknown') AS type, count(*) AS count, avg(score) AS avg_score FROM default_view GROUP BY 1, 2
