WITH
nested AS (
  SELECT o.target_ads_id,
         list(struct_pack(
           id := o.id, ads_id := s.id, ads_name := s.name,
           image_url := CASE WHEN s.image_url = '' THEN []::VARCHAR[] ELSE string_split(s.image_url, ',') END,
           "type" := o.type, price := o.price, owner_id := o.owner_id, owner_name := u.name,
           created_date := o.created_date, status := o.status) ORDER BY o.id) AS offers,
         count(*) AS total_offer
  FROM offers o
  LEFT JOIN ads s ON s.id = o.source_ads_id
  LEFT JOIN users u ON u.id = o.owner_id
  WHERE o.target_ads_id IS NOT NULL
  GROUP BY o.target_ads_id
)
SELECT a.id, n.offers FROM ads a LEFT JOIN nested n ON n.target_ads_id = a.id
