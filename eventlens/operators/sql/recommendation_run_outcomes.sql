WITH runs AS (SELECT DISTINCT * FROM recommendations),
pairs AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM selections s WHERE s.user_id = r.user_id AND s.event_id = r.event_id
            AND s.selection_type = 'calendar' AND s.date_selected <= r.date_added) AS before_,
    EXISTS (SELECT 1 FROM selections s WHERE s.user_id = r.user_id AND s.event_id = r.event_id
            AND s.selection_type = 'link' AND s.date_selected > r.date_added
            AND s.date_selected <= r.date_added + INTERVAL 7 DAY) AS viewed_,
    f.source AS first_source, f.source IS NOT NULL AS later
  FROM runs r LEFT JOIN (
    SELECT r.user_id, r.event_id, r.date_added, r.model_version,
           arg_min(s.selection_source, (s.date_selected, s.id)) AS source
    FROM runs r JOIN selections s ON s.user_id = r.user_id AND s.event_id = r.event_id
      AND s.selection_type = 'calendar' AND s.date_selected > r.date_added
      AND s.date_selected <= r.date_added + INTERVAL 7 DAY GROUP BY ALL) f
  USING (user_id, event_id, date_added, model_version))
SELECT model_version, date_added, count(*) AS pairs, count(DISTINCT user_id) AS users,
       count(*) FILTER (before_) AS already_added, count(*) FILTER (viewed_) AS viewed,
       count(*) FILTER (later AND NOT before_) AS added,
       count(*) FILTER (later AND NOT before_ AND first_source = 'recommended') AS added_recommended
FROM pairs GROUP BY model_version, date_added
