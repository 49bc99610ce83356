WITH e AS (SELECT event_id, count(DISTINCT CASE WHEN selection_type = 'link' THEN id END) AS views
           FROM selections GROUP BY event_id)
SELECT e.event_id, c.id IS NOT NULL AS found, c.title, c.start_time, c.location, e.views
FROM e LEFT JOIN catalog_events c ON c.id = e.event_id
