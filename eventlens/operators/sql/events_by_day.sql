SELECT CAST(start_time AS DATE) AS day, strftime(CAST(start_time AS DATE), '%a, %b %d') AS day_label,
       list(id ORDER BY start_time, id) AS event_ids, count(*) AS n_events
FROM (SELECT * FROM catalog_events WHERE end_time >= TIMESTAMP '2026-03-01 00:00:00') WHERE start_time IS NOT NULL GROUP BY CAST(start_time AS DATE)
