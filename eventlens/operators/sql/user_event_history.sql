SELECT DISTINCT s.user_id, s.event_id, c.title, c.start_time,
       CASE WHEN c.start_time <= TIMESTAMP '2026-03-01 00:00:00' THEN 'previous'
            WHEN c.start_time > TIMESTAMP '2026-03-01 00:00:00' THEN 'upcoming' END AS status
FROM selections s JOIN catalog_events c ON c.id = s.event_id WHERE s.selection_type = 'calendar'
