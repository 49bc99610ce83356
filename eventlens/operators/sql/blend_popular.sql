WITH rcpt AS (SELECT DISTINCT a.user_id FROM ab_assignments a JOIN accounts u ON u.id = a.user_id
              WHERE a.model_version = '1.1.0' AND a.test_flag AND u.recommendation_subscribed IS TRUE),
t AS (SELECT user_id, CAST(rank AS INTEGER) AS rank, event_id, start_time
FROM (SELECT r.user_id, r.event_id, c.start_time,
             row_number() OVER (PARTITION BY r.user_id ORDER BY c.start_time NULLS LAST, r.event_id) AS rank
      FROM recommendations r JOIN catalog_events c ON c.id = r.event_id
      WHERE r.model_version = '1.1.0' AND r.date_added >= TIMESTAMP '2026-03-01 00:00:00'
        AND r.date_added < TIMESTAMP '2026-03-02 00:00:00')
WHERE rank <= 3),
rec AS (SELECT t.user_id, 'recommended' AS section, t.rank AS pos, t.event_id FROM t JOIN rcpt ON rcpt.user_id = t.user_id),
pop AS (WITH adds AS (SELECT event_id, count(DISTINCT id) AS adds FROM selections
              WHERE selection_type = 'calendar' GROUP BY event_id)
SELECT event_id, title, start_time, adds, CAST(rank AS INTEGER) AS rank
FROM (SELECT c.id AS event_id, c.title, c.start_time, a.adds,
             row_number() OVER (ORDER BY a.adds DESC, c.id) AS rank
      FROM catalog_events c JOIN adds a ON a.event_id = c.id
      WHERE c.start_time > TIMESTAMP '2026-03-01 00:00:00')
WHERE rank <= 10),
popu AS (SELECT rcpt.user_id, pop.event_id, pop.rank FROM rcpt, pop
         WHERE NOT EXISTS (SELECT 1 FROM rec WHERE rec.user_id = rcpt.user_id AND rec.event_id = pop.event_id))
SELECT user_id, section, CAST(pos AS INTEGER) AS pos, event_id FROM rec
UNION ALL
SELECT user_id, 'popular', CAST(row_number() OVER (PARTITION BY user_id ORDER BY rank) AS INTEGER), event_id FROM popu
