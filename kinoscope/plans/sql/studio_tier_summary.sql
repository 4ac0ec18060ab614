-- uses: catalog
SELECT Top_Tier_Studio_Flag, count(*) AS titles, count(score) AS scored_titles, avg(score) AS avg_score
FROM default_view GROUP BY Top_Tier_Studio_Flag
