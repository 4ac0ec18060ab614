-- uses: catalog
SELECT coalesce(type, 'Unknown') AS type, count(*) AS count FROM default_view GROUP BY 1
