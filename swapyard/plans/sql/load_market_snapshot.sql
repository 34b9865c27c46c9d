SELECT 'collections' AS table_name, count(*) AS row_count FROM collections
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'ads', count(*) FROM ads
UNION ALL SELECT 'offers', count(*) FROM offers
UNION ALL SELECT 'user_activities', count(*) FROM user_activities
