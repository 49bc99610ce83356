SELECT user_id, event_id, start_time, date_selected, selection_source
FROM (SELECT c.*, e.start_time,
             row_number() OVER (PARTITION BY c.user_id, c.event_id ORDER BY c.id) AS rn
      FROM (SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
            FROM selections WHERE selection_type = 'calendar') c
      JOIN catalog_events e ON e.id = c.event_id
      WHERE e.start_time >= TIMESTAMP '2025-11-02 00:00:00')
WHERE rn = 1
