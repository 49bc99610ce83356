WITH e AS (SELECT f.seq, f.edit_id,
            CASE WHEN c.id IS NULL THEN 'missing' WHEN c.source_id <> f.user_id THEN 'not_owner'
                 WHEN NOT (trim(coalesce(f.title, '')) <> '' AND trim(coalesce(f.date, '')) <> ''
                       AND trim(coalesce(f.start_time, '')) <> '' AND trim(coalesce(f.end_time, '')) <> ''
                       AND trim(coalesce(f.location, '')) <> ''
                       AND try_strptime(f.date, '%Y-%m-%d') IS NOT NULL AND try_strptime(f.start_time, '%H:%M') IS NOT NULL
                       AND try_strptime(f.end_time, '%H:%M') IS NOT NULL
                       AND CAST(try_strptime(f.date, '%Y-%m-%d') AS DATE) >= CAST(f.requested_at AS DATE)) THEN 'invalid'
                 ELSE 'applied' END AS outcome
          FROM event_forms f LEFT JOIN catalog_events c ON c.id = f.edit_id WHERE f.edit_id IS NOT NULL)
SELECT seq, edit_id, outcome,
       coalesce(outcome = 'applied' AND seq = max(CASE WHEN outcome = 'applied' THEN seq END) OVER (PARTITION BY edit_id), false)
         AS winner
FROM e
