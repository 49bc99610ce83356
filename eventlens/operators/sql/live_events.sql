SELECT id, title, start_time, end_time, row_number() OVER (ORDER BY start_time NULLS LAST, id) AS pos
FROM (SELECT * FROM catalog_events WHERE end_time >= TIMESTAMP '2026-03-01 00:00:00')
