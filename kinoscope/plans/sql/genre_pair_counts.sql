-- uses: catalog
, title_genres AS (SELECT DISTINCT mal_id, unnest(genres_list) AS genre FROM default_view)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM title_genres a JOIN title_genres b ON a.mal_id = b.mal_id AND a.genre < b.genre
GROUP BY 1, 2
