WITH r AS (SELECT d.seq, d.event_id, d.user_id, d.requested_at, c.id AS cid, c.source_id, c.start_time
           FROM deletion_requests d LEFT JOIN catalog_events c ON c.id = d.event_id),
f AS (SELECT event_id, min(seq) AS first_del FROM r
      WHERE cid IS NOT NULL AND source_id = user_id AND start_time >= requested_at GROUP BY event_id)
SELECT r.seq, r.event_id,
       CASE WHEN r.cid IS NULL OR r.seq > f.first_del THEN 'missing'
            WHEN r.seq = f.first_del THEN 'deleted'
            WHEN r.source_id = r.user_id THEN 'passed' ELSE 'not_owner' END AS outcome
FROM r LEFT JOIN f ON f.event_id = r.event_id
