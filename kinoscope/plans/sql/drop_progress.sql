-- uses: catalog
, ev AS (SELECT DISTINCT * FROM list_events),
norm AS (SELECT *, lower(regexp_replace(status, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS nstatus FROM ev),
valid AS (
  SELECT event_id, user_id, mal_id, nstatus AS status, episodes_seen, event_time
  FROM norm WHERE nstatus IN ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch')
),
state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, mal_id ORDER BY event_time DESC, event_id DESC) AS rn FROM valid
  ) r WHERE rn = 1
),
dropped AS (
  SELECT mal_id, count(*) AS dropped_users, avg(episodes_seen) AS avg_episodes_seen
  FROM state WHERE status = 'dropped' GROUP BY mal_id
)
SELECT d.mal_id, t.episodes, d.dropped_users, d.avg_episodes_seen,
  CASE WHEN t.episodes > 0 THEN d.avg_episodes_seen / t.episodes END AS avg_share_seen
FROM dropped d LEFT JOIN details_derived t ON t.mal_id = d.mal_id
