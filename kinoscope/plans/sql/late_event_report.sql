WITH ev AS (SELECT DISTINCT * FROM list_events)
SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS day, count(*) AS updates,
  count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 86400000000) AS late,
  CAST(floor(max(epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM ev GROUP BY 1
