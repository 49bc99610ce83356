SELECT id, title, start_time, date_added, row_number() OVER (ORDER BY start_time NULLS LAST, id) AS pos
FROM catalog_events WHERE date_added >= TIMESTAMP '2026-02-28 00:00:00'
