SELECT 'catalog' AS name, count(*) AS rows FROM catalog_events
UNION ALL SELECT 'selections', count(DISTINCT id) FROM selections
UNION ALL SELECT 'accounts', count(*) FROM accounts
