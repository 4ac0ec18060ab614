WITH ch AS (SELECT DISTINCT * FROM detail_changes),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mal_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch) r WHERE rn = 1
)
SELECT mal_id, title, type, source, start_date, year, score, scored_by, rank, popularity, members, favorites, episodes, genres, studios, themes, synopsis
FROM details d WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.mal_id = d.mal_id)
UNION ALL
SELECT mal_id, title, type, source, start_date, year, score, scored_by, rank, popularity, members, favorites, episodes, genres, studios, themes, synopsis
FROM winners WHERE op = 'upsert'
