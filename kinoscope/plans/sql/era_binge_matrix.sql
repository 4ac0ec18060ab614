-- uses: catalog
SELECT Release_Era, Binge_Category, count(*) AS count, avg(score) AS avg_score FROM default_view GROUP BY 1, 2
