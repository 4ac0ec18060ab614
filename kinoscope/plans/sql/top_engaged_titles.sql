-- uses: catalog
SELECT CAST(row_number() OVER (ORDER BY Engagement_Ratio DESC, mal_id) AS BIGINT) AS rank, mal_id, title, members, favorites, Engagement_Ratio
FROM default_view WHERE members >= 1000 AND Engagement_Ratio IS NOT NULL
ORDER BY Engagement_Ratio DESC, mal_id LIMIT 20
