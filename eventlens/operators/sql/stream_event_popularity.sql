SELECT event_id, count(*) FILTER (WHERE selection_type = 'calendar') AS adds,
       count(*) FILTER (WHERE selection_type = 'link') AS views,
       count(DISTINCT user_id) FILTER (WHERE selection_type = 'calendar' AND user_id <> 'anonymous') AS adders
FROM (SELECT DISTINCT * FROM selections) GROUP BY event_id
