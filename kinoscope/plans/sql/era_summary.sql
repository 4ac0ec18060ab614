-- uses: catalog
SELECT Release_Era, count(*) AS count, avg(score) AS avg_score, avg(members) AS avg_members,
  CAST(CASE Release_Era WHEN 'Classic (Pre-2000)' THEN 1 WHEN 'Golden Age (2000-2010)' THEN 2
    WHEN 'Modern (2011-2020)' THEN 3 WHEN 'Current (2021+)' THEN 4 WHEN 'Unknown' THEN 5 ELSE 6 END AS BIGINT) AS era_order
FROM default_view GROUP BY Release_Era
