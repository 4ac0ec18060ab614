-- uses: catalog
SELECT Binge_Category, count(*) AS count,
  CAST(CASE Binge_Category WHEN 'Quick Watch (< 2h)' THEN 1 WHEN 'Weekend Watch (2-5h)' THEN 2 WHEN 'Week Binge (5-13h)' THEN 3
    WHEN 'Standard Series (13-50h)' THEN 4 WHEN 'Long Commitment (50+ h)' THEN 5 WHEN 'Unknown' THEN 6 ELSE 7 END AS BIGINT) AS binge_order
FROM default_view GROUP BY Binge_Category
