WITH promised AS (
    SELECT target_ads_id AS ads_id, id AS offer_id, 'target' AS role, owner_id AS taker_id
    FROM offers WHERE status = 'Accepted'
    UNION ALL
    SELECT o.source_ads_id, o.id, 'source', (SELECT a.seller_id FROM ads a WHERE a.id = o.target_ads_id)
    FROM offers o WHERE o.status = 'Accepted' AND o.source_ads_id IS DISTINCT FROM o.target_ads_id
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY ads_id) AS promises FROM promised WHERE ads_id IN (SELECT id FROM ads)
)
SELECT ads_id, offer_id, role, taker_id, promises FROM counted WHERE promises >= 2
