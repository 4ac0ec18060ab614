-- uses: catalog
SELECT Source_Material_Encoded, count(*) AS count, avg(score) AS avg_score FROM default_view GROUP BY 1
