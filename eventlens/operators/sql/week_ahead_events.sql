SELECT id, title, start_time, row_number() OVER (ORDER BY start_time, id) AS pos
FROM catalog_events WHERE start_time >= TIMESTAMP '2026-03-01 00:00:00' AND start_time < TIMESTAMP '2026-03-07 00:00:00'
