-- uses: catalog
SELECT CAST(row_number() OVER (ORDER BY count DESC, genre) AS BIGINT) AS rank, genre, count
FROM (SELECT genre, count(*) AS count FROM (SELECT unnest(genres_list) AS genre FROM default_view) g GROUP BY genre) c
ORDER BY count DESC, genre LIMIT 12
