SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
FROM selections WHERE selection_type = 'calendar'
