SELECT DISTINCT user_id FROM daily_user_counts WHERE click_count >= 10
