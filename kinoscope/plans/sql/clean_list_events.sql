WITH ev AS (SELECT DISTINCT * FROM list_events),
norm AS (SELECT *, lower(regexp_replace(status, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS nstatus FROM ev),
valid AS (
  SELECT event_id, user_id, mal_id, nstatus AS status, user_score, episodes_seen, is_favorite, event_time, ingest_time, platform
  FROM norm WHERE nstatus IN ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch')
),
state AS (
  SELECT user_id, mal_id, status, user_score, episodes_seen, is_favorite, event_time, event_id
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, mal_id ORDER BY event_time DESC, event_id DESC) AS rn FROM valid) r
  WHERE rn = 1
)
SELECT * FROM valid
