SELECT a.id, (SELECT count(*) FROM offers o WHERE o.target_ads_id = a.id) AS total_offer
FROM ads a
