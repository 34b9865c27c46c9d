WITH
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
SELECT a.id, a.collection_id,
       CASE WHEN a.collection_id IS NOT NULL THEN row_number() OVER (
         PARTITION BY a.collection_id ORDER BY a.created_date DESC NULLS FIRST, a.id DESC) END AS row_num,
       a.name, a.short_description, a.description,
       CASE WHEN a.image_url = '' THEN []::VARCHAR[] ELSE string_split(a.image_url, ',') END AS image_url,
       u.name AS seller_name, a.location_distance,
       coalesce(n.total_offer, 0) AS total_offer, n.offers
FROM ads a
LEFT JOIN users u ON u.id = a.seller_id
LEFT JOIN nested n ON n.target_ads_id = a.id
