SELECT user_id, ads_id, count(*) AS activities
FROM user_activities
WHERE user_id IS NOT NULL AND ads_id IS NOT NULL
GROUP BY user_id, ads_id
