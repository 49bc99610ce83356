WITH f AS (WITH s AS (SELECT DISTINCT id, user_id, search FROM search_log
           WHERE date_searched >= TIMESTAMP '2026-02-28 00:00:00' AND date_searched < TIMESTAMP '2026-03-01 00:00:00'),
l AS (SELECT * FROM catalog_events WHERE end_time >= TIMESTAMP '2026-03-01 00:00:00')
SELECT s.id AS search_id, s.user_id, l.id AS event_id, l.title, l.start_time FROM s JOIN l ON (coalesce(s.search, '') = '' OR lower(l.description) LIKE '%' || lower(s.search) || '%' OR lower(l.title) LIKE '%' || lower(s.search) || '%' OR lower(l.policy_topics) LIKE '%' || lower(s.search) || '%' OR lower(l.academic_areas) LIKE '%' || lower(s.search) || '%' OR lower(l.geographic_regions) LIKE '%' || lower(s.search) || '%' OR lower(l.degrees_programs) LIKE '%' || lower(s.search) || '%' OR lower(l.centers_initiatives) LIKE '%' || lower(s.search) || '%')),
added AS (SELECT DISTINCT user_id, event_id FROM selections WHERE selection_type = 'calendar')
SELECT f.search_id, f.user_id, f.event_id, f.title, f.start_time,
       (a.user_id IS NOT NULL AND f.user_id <> 'anonymous') AS user_flag
FROM f LEFT JOIN added a ON a.user_id = f.user_id AND a.event_id = f.event_id
