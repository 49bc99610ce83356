SELECT id, title AS summary, location, description,
       strftime(start_time, '%Y-%m-%dT%H:%M:%S') AS start_datetime, strftime(end_time, '%Y-%m-%dT%H:%M:%S') AS end_datetime,
       'America/New_York' AS time_zone
FROM catalog_events WHERE start_time IS NOT NULL AND end_time IS NOT NULL
