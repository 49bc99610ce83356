WITH s AS (SELECT DISTINCT id, user_id, date_selected, selection_type, selection_source FROM selections
           WHERE date_selected IS NOT NULL AND user_id <> 'anonymous'),
firsts AS (SELECT *, row_number() OVER (ORDER BY user_id, date_selected, id) AS n,
                  coalesce(date_selected - lag(date_selected) OVER (PARTITION BY user_id ORDER BY date_selected, id)
                           > INTERVAL 30 MINUTE, true) AS begins FROM s),
spans AS (SELECT n, user_id, date_selected, selection_source,
                 coalesce(lead(n) OVER (ORDER BY n), 9223372036854775807) AS stop FROM firsts WHERE begins),
visits AS (SELECT p.n, any_value(p.user_id) AS user_id, any_value(CAST(p.date_selected AS DATE)) AS day,
                  any_value(p.selection_source) AS selection_source, count(*) AS rows_,
                  coalesce(bool_or(f.selection_type = 'calendar'), false) AS adds
           FROM spans p JOIN firsts f ON f.n >= p.n AND f.n < p.stop AND f.user_id = p.user_id GROUP BY p.n)
SELECT day, selection_source, count(*) AS visits, count(DISTINCT user_id) AS users,
       count(*) FILTER (adds) AS adding_visits, CAST(sum(rows_) AS BIGINT) AS selections
FROM visits GROUP BY day, selection_source
