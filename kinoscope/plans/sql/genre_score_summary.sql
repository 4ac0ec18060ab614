-- uses: catalog
SELECT genre, count(*) AS titles, avg(score) AS avg_score
FROM (SELECT mal_id, score, unnest(list_distinct(genres_list)) AS genre FROM default_view) g GROUP BY genre
