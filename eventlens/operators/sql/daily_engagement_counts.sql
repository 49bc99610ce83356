SELECT CAST(date_selected AS DATE) AS day, selection_source,
       count(*) FILTER (WHERE selection_type = 'link') AS views,
       count(*) FILTER (WHERE selection_type = 'calendar') AS adds,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE selection_type = 'link' AND user_id = 'anonymous') AS anonymous_views
FROM (SELECT DISTINCT * FROM selections) WHERE date_selected IS NOT NULL
GROUP BY CAST(date_selected AS DATE), selection_source
