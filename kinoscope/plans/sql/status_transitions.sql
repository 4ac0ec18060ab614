WITH ev AS (SELECT DISTINCT * FROM list_events),
norm AS (SELECT *, lower(regexp_replace(status, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS nstatus FROM ev),
valid AS (
  SELECT event_id, user_id, mal_id, nstatus AS status, event_time
  FROM norm WHERE nstatus IN ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch')
),
paired AS (
  SELECT user_id, status AS to_status,
    lag(status) OVER (PARTITION BY user_id, mal_id ORDER BY event_time, event_id) AS from_status
  FROM valid
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM paired
WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status
