SELECT a.seller_id,
       count(*) AS ads,
       count(*) FILTER (WHERE a.status = 'Active') AS active_ads,
       sum((SELECT count(*) FROM offers o WHERE o.target_ads_id = a.id))::BIGINT AS offers_received,
       sum((SELECT count(*) FROM offers o WHERE o.target_ads_id = a.id AND o.status = 'Accepted'))::BIGINT AS accepted_offers
FROM ads a
WHERE a.seller_id IS NOT NULL
GROUP BY a.seller_id
