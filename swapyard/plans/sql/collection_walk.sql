WITH RECURSIVE ranked AS (
  SELECT collection_id, id,
         row_number() OVER (PARTITION BY collection_id ORDER BY created_date DESC NULLS FIRST, id DESC) AS row_num,
         count(*) OVER (PARTITION BY collection_id) AS n
  FROM ads WHERE collection_id IS NOT NULL
),
walk(collection_id, step, k) AS (
  SELECT DISTINCT collection_id, 1::BIGINT, 1::BIGINT FROM ranked
  UNION ALL
  SELECT w.collection_id, w.step + 1, greatest(w.k, 0) + 1
  FROM walk w
  WHERE greatest(w.k, 0) + 1 <= (SELECT max(n) FROM ranked r WHERE r.collection_id = w.collection_id)
)
SELECT w.collection_id, w.step, r.id, r.row_num
FROM walk w JOIN ranked r ON r.collection_id = w.collection_id AND r.row_num = w.k
