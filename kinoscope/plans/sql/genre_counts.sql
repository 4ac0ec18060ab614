-- uses: catalog
SELECT genre, count(*) AS count FROM (SELECT unnest(genres_list) AS genre FROM default_view) g GROUP BY genre
