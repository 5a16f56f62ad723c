SELECT user_id, name, review_count, friend_count FROM active_profiles
