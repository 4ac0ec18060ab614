WITH ev AS (SELECT DISTINCT * FROM list_events),
norm AS (SELECT *, lower(regexp_replace(status, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS nstatus FROM ev),
valid AS (
  SELECT event_id, user_id, mal_id, nstatus AS status, timezone('UTC', event_time) AS event_time
  FROM norm WHERE nstatus IN ('watching', 'completed', 'on_hold', 'dropped', 'plan_to_watch')
),
months AS (
  SELECT mal_id, unnest(generate_series(min(date_trunc('month', event_time)), (SELECT max(date_trunc('month', event_time)) FROM valid), INTERVAL 1 MONTH)) AS month
  FROM valid GROUP BY mal_id
),
states AS (
  SELECT m.mal_id, m.month, v.user_id, arg_max(v.status, (v.event_time, v.event_id)) AS status
  FROM months m JOIN valid v ON v.mal_id = m.mal_id AND v.event_time < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
),
counts AS (
  SELECT mal_id, CAST(month AS DATE) AS month,
    count(*) FILTER (status = 'watching') AS watching, count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (status = 'on_hold') AS on_hold, count(*) FILTER (status = 'dropped') AS dropped,
    count(*) FILTER (status = 'plan_to_watch') AS plan_to_watch, count(*) AS total
  FROM states GROUP BY ALL
)
SELECT *, completed / total AS "Completion_Ratio", plan_to_watch / total AS "Backlog_Ratio", dropped / total AS "Drop_Rate" FROM counts
