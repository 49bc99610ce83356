SELECT id, title,
       CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL
            ELSE CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL ELSE strftime(start_time, '%I:%M %p') || ' - ' || strftime(end_time, '%I:%M %p') || ' (' || CAST((((date_sub('second', start_time, end_time) % 86400) + 86400) % 86400) // 60 AS VARCHAR) || ' mins)' END || ' at ' || coalesce(location, '') END AS timing_location,
       coalesce(description, '') AS description
FROM catalog_events
