WITH m AS (SELECT a.user_id, a.test_flag, a.date_added, u.recommendation_subscribed
FROM ab_assignments a JOIN accounts u ON u.id = a.user_id WHERE a.model_version = '1.1.0'),
ever AS (SELECT DISTINCT user_id FROM m WHERE test_flag),
t AS (SELECT count(*) FILTER (WHERE m.user_id IN (SELECT user_id FROM ever) AND m.recommendation_subscribed IS TRUE)
             AS subscribed_rows,
             count(*) FILTER (WHERE m.test_flag) AS treated_rows FROM m)
SELECT subscribed_rows, treated_rows,
       CASE WHEN treated_rows = 0 THEN NULL ELSE 100.0 * subscribed_rows / treated_rows END AS pct FROM t
