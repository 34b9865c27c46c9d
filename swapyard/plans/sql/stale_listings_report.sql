SELECT a.id, a.name, a.seller_id, a.collection_id, a.created_date,
       (SELECT max(o.created_date) FROM offers o WHERE o.target_ads_id = a.id) AS last_offer_date,
       (SELECT max(u.created_date) FROM user_activities u WHERE u.ads_id = a.id) AS last_interaction_date
FROM ads a
WHERE a.status = 'Active'
  AND NOT EXISTS (SELECT 1 FROM offers o
                  WHERE o.target_ads_id = a.id AND o.created_date >= TIMESTAMP '2025-01-01 00:00:00')
  AND NOT EXISTS (SELECT 1 FROM user_activities u
                  WHERE u.ads_id = a.id AND u.created_date >= TIMESTAMP '2025-01-01 00:00:00')
