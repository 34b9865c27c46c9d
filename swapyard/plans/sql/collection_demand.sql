SELECT c.id AS collection_id,
       (SELECT count(*) FROM ads a WHERE a.collection_id = c.id) AS ads,
       (SELECT count(*) FROM offers o JOIN ads a ON a.id = o.target_ads_id
         WHERE a.collection_id = c.id) AS offers_received,
       (SELECT count(*) FROM user_activities x JOIN ads a ON a.id = x.ads_id
         WHERE a.collection_id = c.id) AS interactions,
       (SELECT count(DISTINCT x.user_id) FROM user_activities x JOIN ads a ON a.id = x.ads_id
         WHERE a.collection_id = c.id) AS interacting_users
FROM collections c
