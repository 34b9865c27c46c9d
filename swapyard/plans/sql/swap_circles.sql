WITH RECURSIVE wishes AS (
    SELECT o.id AS offer_id, a.id AS ads_id, o.owner_id AS bidder_id, a.seller_id
    FROM offers o JOIN ads a ON a.id = o.target_ads_id
    WHERE o.type = 'Goods' AND o.status = 'New' AND a.status = 'Active' AND o.owner_id <> a.seller_id
), reach AS (
    SELECT bidder_id AS a, seller_id AS b FROM wishes
    UNION
    SELECT r.a, w.seller_id FROM reach r JOIN wishes w ON w.bidder_id = r.b
), circles AS (
    SELECT r.a AS id, min(r.b) AS circle_id, count(*) AS members
    FROM reach r JOIN reach back ON back.a = r.b AND back.b = r.a GROUP BY r.a
)
SELECT w.offer_id, w.ads_id, w.bidder_id, w.seller_id, c.circle_id, c.members
FROM wishes w JOIN circles c ON c.id = w.bidder_id JOIN circles d ON d.id = w.seller_id AND d.circle_id = c.circle_id
