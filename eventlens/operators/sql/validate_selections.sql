WITH s AS (SELECT DISTINCT * FROM selections),
r AS (SELECT s.id, list_sort(list_filter([
        CASE WHEN s.selection_type IS NULL OR s.selection_type NOT IN ('link', 'calendar') THEN 'bad_type' END,
        CASE WHEN s.selection_source IS NULL OR s.selection_source NOT IN
             ('site', 'recommended', 'popular', 'weekly_email', 'newevent_email') THEN 'bad_source' END,
        CASE WHEN s.date_selected IS NULL THEN 'no_time' END,
        CASE WHEN s.selection_type = 'calendar' AND s.user_id = 'anonymous' THEN 'anonymous_add' END,
        CASE WHEN c.id IS NULL THEN 'unknown_event' END,
        CASE WHEN s.received_at > s.date_selected + INTERVAL 1 HOUR THEN 'late' END], lambda x: x IS NOT NULL)) AS reasons
      FROM s LEFT JOIN catalog_events c ON c.id = s.event_id)
SELECT id, reasons FROM r WHERE len(reasons) > 0
