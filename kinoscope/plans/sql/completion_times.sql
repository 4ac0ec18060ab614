WITH ev AS (SELECT DISTINCT * FROM list_events),
norm AS (SELECT *, lower(regexp_replace(status, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS nstatus FROM ev),
valid AS (
  SELECT event_id, user_id, mal_id, nstatus AS status, timezone('UTC', event_time) AS event_time
  FROM norm WHERE nstatus IN ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch')
),
starts AS (SELECT user_id, mal_id, min(event_time) AS t FROM valid WHERE status = 'watching' GROUP BY ALL),
viewings AS (
  SELECT s.mal_id, s.t, (SELECT min(event_time) FROM valid v WHERE v.user_id = s.user_id AND v.mal_id = s.mal_id AND status = 'completed' AND event_time >= s.t) AS done
  FROM starts s
  WHERE NOT EXISTS (FROM valid v WHERE v.user_id = s.user_id AND v.mal_id = s.mal_id AND status = 'completed' AND event_time < s.t)
),
lengths AS (
  SELECT mal_id, done IS NOT NULL AS finished,
    (epoch_us(coalesce(done, (SELECT max(event_time) FROM valid))) - epoch_us(t)) // 86400000000 AS days
  FROM viewings
),
steps AS (
  SELECT f.mal_id, f.days, f.finished, (SELECT count(*) FROM lengths l WHERE l.mal_id = f.mal_id AND l.days >= f.days) AS at_risk
  FROM (SELECT mal_id, days, count(*) AS finished FROM lengths WHERE finished GROUP BY ALL) f
)
SELECT mal_id, days, at_risk, finished,
  (SELECT 1 - product(1 - e.finished / e.at_risk ORDER BY e.days) FROM steps e WHERE e.mal_id = s.mal_id AND e.days <= s.days) AS finished_share
FROM steps s
