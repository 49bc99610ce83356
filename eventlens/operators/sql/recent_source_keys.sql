SELECT DISTINCT source_id FROM catalog_events WHERE start_time >= TIMESTAMP '2026-02-28 00:00:00'
