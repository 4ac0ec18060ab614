-- uses: catalog
, ev AS (SELECT DISTINCT * FROM list_events),
norm AS (SELECT *, lower(regexp_replace(status, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS nstatus FROM ev),
valid AS (
  SELECT event_id, user_id, mal_id, nstatus AS status, timezone('UTC', event_time) AS event_time
  FROM norm WHERE nstatus IN ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch')
),
finished AS (
  SELECT user_id, mal_id, year(min(event_time)) AS year FROM valid WHERE status = 'completed' GROUP BY user_id, mal_id
),
watched AS (
  SELECT f.*, d.genres_list, greatest(coalesce(d."Total_Watch_Time_Hours", 0), 0) AS hours
  FROM finished f LEFT JOIN details_derived d USING (mal_id)
),
totals AS (SELECT user_id, year, count(*) AS titles, round(sum(hours), 2) AS hours FROM watched GROUP BY ALL),
genres AS (
  SELECT user_id, year, genre, count(*) AS n
  FROM (SELECT user_id, year, unnest(list_distinct(genres_list)) AS genre FROM watched) g GROUP BY ALL
),
top AS (SELECT * FROM genres QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY n DESC, genre) = 1)
SELECT t.user_id, CAST(t.year AS INTEGER) AS year, t.titles, t.hours, top.genre AS top_genre, coalesce(top.n, 0) AS top_genre_titles,
  CASE WHEN count(*) OVER y > 1 THEN (rank() OVER (PARTITION BY t.year ORDER BY t.hours) - 1) / (count(*) OVER y - 1) END AS more_hours_than
FROM totals t LEFT JOIN top USING (user_id, year)
WINDOW y AS (PARTITION BY t.year)
