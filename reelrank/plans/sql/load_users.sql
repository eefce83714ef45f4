-- Users copied as given, a missing zip code as ''.
SELECT user_id, gender, age, occupation, coalesce(zip_code, '') AS zip_code FROM users
