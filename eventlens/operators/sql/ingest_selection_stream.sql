SELECT DISTINCT *, CAST(date_selected AS DATE) AS day FROM selections
WHERE selection_type IN ('link', 'calendar')
  AND selection_source IN ('site', 'recommended', 'popular', 'weekly_email', 'newevent_email')
  AND date_selected IS NOT NULL AND NOT (selection_type = 'calendar' AND user_id = 'anonymous')
