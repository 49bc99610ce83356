SELECT * FROM (
  SELECT id, any_value(user_id) AS user_id, any_value(event_id) AS event_id, any_value(date_selected) AS date_selected,
         any_value(selection_type) AS selection_type, any_value(selection_source) AS selection_source,
         any_value(received_at) AS received_at,
         any_value(CASE WHEN selection_type NOT IN ('link', 'calendar') THEN 'bad_type'
                        WHEN selection_source NOT IN ('site', 'recommended', 'popular', 'weekly_email', 'newevent_email')
                        THEN 'bad_source'
                        WHEN date_selected IS NULL THEN 'no_time'
                        WHEN selection_type = 'calendar' AND user_id = 'anonymous' THEN 'anonymous_add' END) AS reason,
         CAST(any_value(date_selected) AS DATE) AS day
  FROM selections GROUP BY id)
WHERE reason IS NOT NULL
