-- uses: catalog
SELECT count(*) AS titles, avg(score) AS avg_score, avg(episodes) AS avg_episodes, avg(members) AS avg_members,
  (SELECT count(DISTINCT genre) FROM (SELECT unnest(genres_list) AS genre FROM enriched) g) AS available_genres
FROM default_view
