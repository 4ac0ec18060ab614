WITH ev AS (SELECT DISTINCT * FROM list_events),
norm AS (SELECT *, lower(regexp_replace(status, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS nstatus FROM ev),
valid AS (
  SELECT event_id, user_id, event_time
  FROM norm WHERE nstatus IN ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch')
),
flagged AS (
  SELECT *,
    CASE WHEN lag(event_time) OVER w IS NULL
           OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 30 * 60 * 1000000
         THEN 1 ELSE 0 END AS starts
  FROM valid WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS updates,
  CAST(epoch_us(max(event_time)) - epoch_us(min(event_time)) AS DOUBLE) / 1000000 AS duration_seconds
FROM numbered GROUP BY user_id, session
