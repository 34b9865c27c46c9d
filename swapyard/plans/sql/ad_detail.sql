WITH
reqs AS (
  SELECT DISTINCT request_id, route, collection_id, ads_id, current_index, viewer_id FROM view_requests
),
ranked AS (
  SELECT id, collection_id,
         row_number() OVER (PARTITION BY collection_id ORDER BY created_date DESC NULLS FIRST, id DESC) AS row_num,
         count(*) OVER (PARTITION BY collection_id) AS n
  FROM ads WHERE collection_id IS NOT NULL
),
nested AS (
  SELECT o.target_ads_id,
         list(struct_pack(
           id := o.id, ads_id := s.id, ads_name := s.name,
           image_url := CASE WHEN s.image_url = '' THEN []::VARCHAR[] ELSE string_split(s.image_url, ',') END,
           "type" := o.type, price := o.price, owner_name := u.name,
           created_date := o.created_date, status := o.status) ORDER BY o.id) AS offers,
         count(*) AS total_offer
  FROM offers o
  LEFT JOIN ads s ON s.id = o.source_ads_id
  LEFT JOIN users u ON u.id = o.owner_id
  WHERE o.target_ads_id IS NOT NULL
  GROUP BY o.target_ads_id
)
, chosen AS (
SELECT request_id, route, viewer_id, ads_id AS id, 1::BIGINT AS row_num FROM reqs WHERE route = 'detail'
)
SELECT ch.request_id, ch.row_num, a.id, a.name, a.short_description, a.description,
       CASE WHEN a.image_url = '' THEN []::VARCHAR[] ELSE string_split(a.image_url, ',') END AS image_url,
       u.name AS seller_name, a.location_distance,
       EXISTS (SELECT 1 FROM user_activities x WHERE x.ads_id = a.id AND x.user_id = ch.viewer_id) AS is_like,
       coalesce(n.total_offer, 0) AS total_offer, n.offers
FROM chosen ch
JOIN ads a ON a.id = ch.id
LEFT JOIN users u ON u.id = a.seller_id
LEFT JOIN nested n ON n.target_ads_id = a.id
