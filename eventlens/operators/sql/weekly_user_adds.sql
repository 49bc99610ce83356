WITH a AS (SELECT user_id, event_id, start_time, date_selected, selection_source
FROM (SELECT c.*, e.start_time,
             row_number() OVER (PARTITION BY c.user_id, c.event_id ORDER BY c.id) AS rn
      FROM (SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
            FROM selections WHERE selection_type = 'calendar') c
      JOIN catalog_events e ON e.id = c.event_id
      WHERE e.start_time >= TIMESTAMP '2025-11-02 00:00:00')
WHERE rn = 1),
w AS (SELECT range AS i FROM range(0, 14))
SELECT a.user_id, CAST(DATE '2025-11-02' + CAST(7 * w.i AS INTEGER) AS DATE) AS week, count(*) AS user_adds
FROM a JOIN w ON a.start_time >= TIMESTAMP '2025-11-02 00:00:00' + to_days(CAST(7 * w.i AS INTEGER))
             AND a.start_time <= TIMESTAMP '2025-11-02 00:00:00' + to_days(CAST(7 * w.i + 7 AS INTEGER))
GROUP BY a.user_id, w.i
