SELECT 'catalog_events' AS "table", (SELECT count(*) FROM catalog_events) AS n_rows,
       (SELECT count(DISTINCT id) FROM catalog_events) AS n_keys,
       (SELECT count(*) FROM catalog_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_events)) AS n_exact_repeats,
       (SELECT count(*) FROM catalog_events WHERE id IS NULL) AS n_null_keys
UNION ALL
SELECT 'event_pages' AS "table", (SELECT count(*) FROM event_pages) AS n_rows,
       (SELECT count(DISTINCT page_id) FROM event_pages) AS n_keys,
       (SELECT count(*) FROM event_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_pages)) AS n_exact_repeats,
       (SELECT count(*) FROM event_pages WHERE page_id IS NULL) AS n_null_keys
UNION ALL
SELECT 'accounts' AS "table", (SELECT count(*) FROM accounts) AS n_rows,
       (SELECT count(DISTINCT id) FROM accounts) AS n_keys,
       (SELECT count(*) FROM accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS n_exact_repeats,
       (SELECT count(*) FROM accounts WHERE id IS NULL) AS n_null_keys
UNION ALL
SELECT 'selections' AS "table", (SELECT count(*) FROM selections) AS n_rows,
       (SELECT count(DISTINCT id) FROM selections) AS n_keys,
       (SELECT count(*) FROM selections) - (SELECT count(*) FROM (SELECT DISTINCT * FROM selections)) AS n_exact_repeats,
       (SELECT count(*) FROM selections WHERE id IS NULL) AS n_null_keys
UNION ALL
SELECT 'search_log' AS "table", (SELECT count(*) FROM search_log) AS n_rows,
       (SELECT count(DISTINCT id) FROM search_log) AS n_keys,
       (SELECT count(*) FROM search_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_log)) AS n_exact_repeats,
       (SELECT count(*) FROM search_log WHERE id IS NULL) AS n_null_keys
UNION ALL
SELECT 'recommendations' AS "table", (SELECT count(*) FROM recommendations) AS n_rows,
       (SELECT count(DISTINCT user_id) FROM recommendations) AS n_keys,
       (SELECT count(*) FROM recommendations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM recommendations)) AS n_exact_repeats,
       (SELECT count(*) FROM recommendations WHERE user_id IS NULL) AS n_null_keys
UNION ALL
SELECT 'ab_assignments' AS "table", (SELECT count(*) FROM ab_assignments) AS n_rows,
       (SELECT count(DISTINCT user_id) FROM ab_assignments) AS n_keys,
       (SELECT count(*) FROM ab_assignments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_assignments)) AS n_exact_repeats,
       (SELECT count(*) FROM ab_assignments WHERE user_id IS NULL) AS n_null_keys
UNION ALL
SELECT 'event_forms' AS "table", (SELECT count(*) FROM event_forms) AS n_rows,
       (SELECT count(DISTINCT seq) FROM event_forms) AS n_keys,
       (SELECT count(*) FROM event_forms) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_forms)) AS n_exact_repeats,
       (SELECT count(*) FROM event_forms WHERE seq IS NULL) AS n_null_keys
UNION ALL
SELECT 'deletion_requests' AS "table", (SELECT count(*) FROM deletion_requests) AS n_rows,
       (SELECT count(DISTINCT seq) FROM deletion_requests) AS n_keys,
       (SELECT count(*) FROM deletion_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deletion_requests)) AS n_exact_repeats,
       (SELECT count(*) FROM deletion_requests WHERE seq IS NULL) AS n_null_keys
UNION ALL
SELECT 'preference_requests' AS "table", (SELECT count(*) FROM preference_requests) AS n_rows,
       (SELECT count(DISTINCT seq) FROM preference_requests) AS n_keys,
       (SELECT count(*) FROM preference_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM preference_requests)) AS n_exact_repeats,
       (SELECT count(*) FROM preference_requests WHERE seq IS NULL) AS n_null_keys
UNION ALL
SELECT 'sign_ins' AS "table", (SELECT count(*) FROM sign_ins) AS n_rows,
       (SELECT count(DISTINCT seq) FROM sign_ins) AS n_keys,
       (SELECT count(*) FROM sign_ins) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sign_ins)) AS n_exact_repeats,
       (SELECT count(*) FROM sign_ins WHERE seq IS NULL) AS n_null_keys
