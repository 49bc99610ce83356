SELECT date_trunc('hour', date_selected) AS window_start, selection_source, selection_type, count(*) AS n
FROM (SELECT DISTINCT * FROM selections) WHERE date_selected IS NOT NULL
GROUP BY date_trunc('hour', date_selected), selection_source, selection_type
