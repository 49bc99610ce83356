SELECT source_id AS user_id, id AS event_id, title, start_time,
       coalesce(start_time > TIMESTAMP '2026-03-01 00:00:00', false) AS upcoming
FROM catalog_events WHERE source_id IN (SELECT id FROM accounts)
