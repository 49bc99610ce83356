SELECT a.user_id, a.test_flag, a.date_added, u.recommendation_subscribed
FROM ab_assignments a JOIN accounts u ON u.id = a.user_id WHERE a.model_version = '1.1.0'
