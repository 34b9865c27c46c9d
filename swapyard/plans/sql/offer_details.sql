SELECT o.id, o.target_ads_id, o.owner_id, s.id AS ads_id, s.name AS ads_name,
       CASE WHEN s.image_url = '' THEN []::VARCHAR[] ELSE string_split(s.image_url, ',') END AS image_url,
       o.type, o.price, u.name AS owner_name, o.created_date, o.status
FROM offers o
LEFT JOIN ads s ON s.id = o.source_ads_id
LEFT JOIN users u ON u.id = o.owner_id
