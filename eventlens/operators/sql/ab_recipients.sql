SELECT DISTINCT a.user_id, u.email, u.recommendation_subscribed
FROM ab_assignments a JOIN accounts u ON u.id = a.user_id WHERE a.model_version = '1.1.0' AND a.test_flag
