SELECT * FROM active_profiles
