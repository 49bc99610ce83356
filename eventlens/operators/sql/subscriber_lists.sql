SELECT 'daily' AS list, id AS user_id, email FROM accounts WHERE daily_subscribed IS TRUE
UNION ALL SELECT 'newevents', id, email FROM accounts WHERE newevents_subscribed IS TRUE
UNION ALL SELECT 'recommendation', id, email FROM accounts WHERE recommendation_subscribed IS TRUE
