-- One default user record per distinct non-null rater.
SELECT DISTINCT user_id, 'M' AS gender, 25 AS age, 'other' AS occupation, '00000' AS zip_code
FROM ratings WHERE user_id IS NOT NULL
