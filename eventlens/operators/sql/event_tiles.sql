SELECT id, title, timing, day_label, rsvp,
       CASE WHEN contains(rsvp, '@') THEN 'email' WHEN contains(rsvp, '.') THEN 'url' ELSE 'text' END AS rsvp_kind
FROM (SELECT id, title, CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL ELSE strftime(start_time, '%I: %M %p') || ' - ' || strftime(end_time, '%I: %M %p') || ' (' || CAST((((date_sub('second', start_time, end_time) % 86400) + 86400) % 86400) // 60 AS VARCHAR) || ' mins)' END AS timing, strftime(start_time, '%a %b %d') AS day_label,
             CASE WHEN rsvp_required IS TRUE THEN
                  CASE WHEN coalesce(rsvp_email_url, '') = '' THEN 'Yes' ELSE replace(rsvp_email_url, ' ', '') END
                  ELSE 'No' END AS rsvp
      FROM catalog_events)
