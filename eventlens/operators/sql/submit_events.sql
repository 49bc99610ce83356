SELECT seq, nullif(title, '') AS title,
       CAST(strptime(date || ' ' || start_time, '%Y-%m-%d %H:%M') AS TIMESTAMP) AS start_time,
       CAST(strptime(date || ' ' || end_time, '%Y-%m-%d %H:%M') AS TIMESTAMP) AS end_time,
       nullif(location, '') AS location, nullif(description, '') AS description,
       CAST(try_strptime(nullif(rsvp_deadline, ''), '%Y-%m-%d') AS DATE) AS rsvp_date,
       coalesce(rsvp_email_url <> '', false) AS rsvp_required,
       coalesce(ticketed_event_instructions <> '', false) AS ticketed_event,
       'user' AS source, user_id AS source_id, requested_at AS date_added
FROM event_forms WHERE edit_id IS NULL AND trim(coalesce(title, '')) <> '' AND trim(coalesce(date, '')) <> '' AND trim(coalesce(start_time, '')) <> ''
  AND trim(coalesce(end_time, '')) <> '' AND trim(coalesce(location, '')) <> ''
  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL AND try_strptime(start_time, '%H:%M') IS NOT NULL
  AND try_strptime(end_time, '%H:%M') IS NOT NULL
  AND CAST(try_strptime(date, '%Y-%m-%d') AS DATE) >= CAST(requested_at AS DATE)
