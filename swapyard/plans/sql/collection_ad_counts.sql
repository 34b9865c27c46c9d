SELECT c.id, c.name, c.icon_url,
       (SELECT count(*) FROM ads a WHERE a.collection_id = c.id) AS total_number_ads
FROM collections c
