SELECT user_id, event_id, date_added FROM recommendations WHERE model_version = '1.1.0'
