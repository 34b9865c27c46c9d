WITH reqs AS (
  SELECT DISTINCT request_id, route, collection_id, ads_id, current_index FROM view_requests
  WHERE route IN ('detail', 'first', 'next', 'previous')
),
sized AS (
  SELECT r.*, (SELECT count(*) FROM ads a WHERE a.collection_id = r.collection_id) AS n,
         EXISTS (SELECT 1 FROM ads a WHERE a.id = r.ads_id) AS found
  FROM reqs r
)
SELECT request_id, route, 'not_found' AS reason FROM sized
WHERE NOT coalesce(CASE route
  WHEN 'detail' THEN found
  WHEN 'first' THEN collection_id IS NOT NULL AND n > 0
  WHEN 'next' THEN collection_id IS NOT NULL AND current_index IS NOT NULL AND greatest(current_index, 0) + 1 <= n
  WHEN 'previous' THEN collection_id IS NOT NULL AND current_index IS NOT NULL AND least(current_index - 1, n) >= 1
END, false)
