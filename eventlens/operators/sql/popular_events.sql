WITH adds AS (SELECT event_id, count(DISTINCT id) AS adds FROM selections
              WHERE selection_type = 'calendar' GROUP BY event_id)
SELECT event_id, title, start_time, adds, CAST(rank AS INTEGER) AS rank
FROM (SELECT c.id AS event_id, c.title, c.start_time, a.adds,
             row_number() OVER (ORDER BY a.adds DESC, c.id) AS rank
      FROM catalog_events c JOIN adds a ON a.event_id = c.id
      WHERE c.start_time > TIMESTAMP '2026-03-01 00:00:00')
WHERE rank <= 10
