WITH fa AS (SELECT user_id, event_id, id, date_selected, selection_source
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, event_id ORDER BY id) AS rn
      FROM (SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
            FROM selections WHERE selection_type = 'calendar'))
WHERE rn = 1 AND date_selected <= TIMESTAMP '2026-03-01 00:00:00'),
active AS (SELECT user_id FROM fa GROUP BY user_id
           HAVING count(*) >= 5 AND max(date_selected) >= TIMESTAMP '2026-02-24 00:00:00')
SELECT user_id, event_id, date_selected FROM fa WHERE user_id IN (SELECT user_id FROM active)
