WITH a AS (SELECT user_id, event_id, start_time, date_selected, selection_source
FROM (SELECT c.*, e.start_time,
             row_number() OVER (PARTITION BY c.user_id, c.event_id ORDER BY c.id) AS rn
      FROM (SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
            FROM selections WHERE selection_type = 'calendar') c
      JOIN catalog_events e ON e.id = c.event_id
      WHERE e.start_time >= TIMESTAMP '2025-11-02 00:00:00')
WHERE rn = 1),
s AS (SELECT r.user_id, r.event_id, EXISTS (SELECT 1 FROM a WHERE a.user_id = r.user_id AND a.event_id = r.event_id) AS m
      FROM recommendations r WHERE r.model_version = '1.1.0'),
t AS (SELECT count(*) FILTER (WHERE m) AS matched, count(*) AS stored FROM s)
SELECT matched, stored, CASE WHEN stored = 0 THEN NULL ELSE 100.0 * matched / stored END AS pct FROM t
