-- uses: catalog
SELECT theme, count(*) AS count FROM (SELECT unnest(themes_list) AS theme FROM default_view) g GROUP BY theme
