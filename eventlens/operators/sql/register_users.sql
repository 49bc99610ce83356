WITH n AS (SELECT user_id AS id, seq, email, requested_at FROM (
             SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn FROM sign_ins
             WHERE user_id NOT IN (SELECT id FROM accounts)) WHERE rn = 1),
c AS (SELECT n.*, min(seq) OVER (PARTITION BY lower(email)) AS first_seq FROM n)
SELECT id, email, true AS daily_subscribed, true AS recommendation_subscribed, true AS newevents_subscribed,
       requested_at AS created_at, 'user' AS user_type,
       CASE WHEN lower(email) IN (SELECT lower(email) FROM accounts) OR seq <> first_seq THEN 'email_taken'
            ELSE 'created' END AS outcome
FROM c
