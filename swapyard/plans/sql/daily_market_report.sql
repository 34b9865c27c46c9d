WITH created AS (
    SELECT CAST(created_date AS DATE) AS day, 'u' AS kind, NULL AS user_id FROM users
    UNION ALL SELECT CAST(created_date AS DATE), 'a', seller_id FROM ads
    UNION ALL SELECT CAST(created_date AS DATE), 'o', owner_id FROM offers
    UNION ALL SELECT CAST(created_date AS DATE), 'i', user_id FROM user_activities
)
SELECT day, count(*) FILTER (kind = 'u') AS new_users, count(*) FILTER (kind = 'a') AS new_ads,
       count(*) FILTER (kind = 'o') AS new_offers, count(*) FILTER (kind = 'i') AS interactions,
       count(DISTINCT user_id) AS active_users
FROM created WHERE day IS NOT NULL GROUP BY day
