SELECT 'ads' AS table_name, id, 'collection_id' AS column_name, collection_id AS value FROM ads
  WHERE collection_id IS NOT NULL AND collection_id NOT IN (SELECT id FROM collections)
UNION ALL
SELECT 'ads', id, 'seller_id', seller_id FROM ads
  WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'offers', id, 'target_ads_id', target_ads_id FROM offers
  WHERE target_ads_id IS NOT NULL AND target_ads_id NOT IN (SELECT id FROM ads)
UNION ALL
SELECT 'offers', id, 'source_ads_id', source_ads_id FROM offers
  WHERE source_ads_id IS NOT NULL AND source_ads_id NOT IN (SELECT id FROM ads)
UNION ALL
SELECT 'offers', id, 'owner_id', owner_id FROM offers
  WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'user_activities', id, 'ads_id', ads_id FROM user_activities
  WHERE ads_id IS NOT NULL AND ads_id NOT IN (SELECT id FROM ads)
UNION ALL
SELECT 'user_activities', id, 'user_id', user_id FROM user_activities
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
