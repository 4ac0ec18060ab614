-- uses: catalog
SELECT mal_id, title, type, score, episodes, year_clean, members, Engagement_Ratio, Completion_Ratio,
  Drop_Rate, Binge_Category
FROM default_view
