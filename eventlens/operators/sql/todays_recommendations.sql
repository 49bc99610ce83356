SELECT user_id, CAST(rank AS INTEGER) AS rank, event_id, start_time
FROM (SELECT r.user_id, r.event_id, c.start_time,
             row_number() OVER (PARTITION BY r.user_id ORDER BY c.start_time NULLS LAST, r.event_id) AS rank
      FROM recommendations r JOIN catalog_events c ON c.id = r.event_id
      WHERE r.model_version = '1.1.0' AND r.date_added >= TIMESTAMP '2026-03-01 00:00:00'
        AND r.date_added < TIMESTAMP '2026-03-02 00:00:00')
WHERE rank <= 3
