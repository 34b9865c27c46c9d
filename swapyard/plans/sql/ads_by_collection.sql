SELECT row_number() OVER (PARTITION BY a.collection_id ORDER BY a.created_date DESC NULLS FIRST, a.id DESC) AS position,
       a.id, a.name, a.type, a.short_description, a.description,
       CASE WHEN a.image_url = '' THEN []::VARCHAR[] ELSE string_split(a.image_url, ',') END AS image_url,
       a.seller_id, u.name AS seller_name, a.location_distance, a.status, a.created_date,
       a.collection_id, c.name AS collection_name
FROM ads a
JOIN collections c ON c.id = a.collection_id
JOIN users u ON u.id = a.seller_id
WHERE a.status = 'Active'
  AND a.collection_id IN (SELECT collection_id FROM view_requests WHERE route = 'by_collection' AND collection_id IS NOT NULL)
