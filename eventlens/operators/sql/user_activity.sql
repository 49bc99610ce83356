SELECT user_id, count(*) AS n_adds, max(date_selected) AS last_add
FROM (SELECT user_id, event_id, id, date_selected, selection_source
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_id ORDER BY id) AS rn
      FROM (SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
            FROM selections WHERE selection_type = 'calendar'))
WHERE rn = 1 AND date_selected <= TIMESTAMP '2026-03-01 00:00:00') GROUP BY user_id
