SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, coalesce(platform, 'unknown') AS platform, count(DISTINCT event_id) AS updates
FROM list_events GROUP BY 1, 2
