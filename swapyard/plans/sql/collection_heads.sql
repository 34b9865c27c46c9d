SELECT collection_id, id, created_date, collection_size FROM (
  SELECT collection_id, id, created_date,
         row_number() OVER (PARTITION BY collection_id ORDER BY created_date DESC NULLS FIRST, id DESC) AS row_num,
         count(*) OVER (PARTITION BY collection_id) AS collection_size
  FROM ads WHERE collection_id IS NOT NULL
) WHERE row_num = 1
