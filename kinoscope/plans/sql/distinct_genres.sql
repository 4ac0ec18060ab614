-- uses: catalog
SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS BIGINT) AS position
FROM (SELECT DISTINCT unnest(genres_list) AS genre FROM enriched) g
