SELECT 'details' AS side, mal_id, count(*) AS n FROM details GROUP BY mal_id HAVING count(*) > 1
UNION ALL
SELECT 'stats' AS side, mal_id, count(*) AS n FROM stats GROUP BY mal_id HAVING count(*) > 1
