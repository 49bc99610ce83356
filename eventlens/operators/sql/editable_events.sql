SELECT id, source_id AS owner, coalesce(title, '') AS title,
       coalesce(strftime(start_time, '%Y-%m-%d'), '') AS date, coalesce(strftime(start_time, '%H:%M'), '') AS start,
       coalesce(strftime(end_time, '%H:%M'), '') AS "end", coalesce(location, '') AS location,
       coalesce(description, '') AS description, coalesce(strftime(rsvp_date, '%Y-%m-%d'), '') AS rsvp_deadline,
       coalesce(rsvp_email_url, '') AS rsvp_email_url,
       coalesce(ticketed_event_instructions, '') AS ticketed_event_instructions,
       coalesce(contact_name, '') AS contact_name, coalesce(contact_email, '') AS contact_email
FROM catalog_events WHERE source = 'user'
