WITH acted AS (
    SELECT seller_id AS user_id, created_date FROM ads
    UNION ALL SELECT owner_id, created_date FROM offers
    UNION ALL SELECT user_id, created_date FROM user_activities
), cohorts AS (
    SELECT id, CAST(date_trunc('month', created_date) AS DATE) AS cohort FROM users WHERE created_date IS NOT NULL
)
SELECT c.cohort, date_diff('month', c.cohort, date_trunc('month', a.created_date)) AS months_since,
       (SELECT count(*) FROM cohorts m WHERE m.cohort = c.cohort) AS members, count(DISTINCT c.id) AS active_users
FROM cohorts c JOIN acted a ON a.user_id = c.id
WHERE date_trunc('month', a.created_date) >= c.cohort GROUP BY c.cohort, months_since
