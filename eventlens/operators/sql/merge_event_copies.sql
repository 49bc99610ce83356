WITH keyed AS (
    SELECT *, CASE WHEN source = 'scraped' THEN 'page ' || source_id ELSE 'event ' || id END AS page FROM catalog_events
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY page) AS copies,
        first_value(id) OVER (PARTITION BY page ORDER BY date_added NULLS FIRST, id) AS kept_id,
        first_value(date_added) OVER (PARTITION BY page ORDER BY date_added NULLS FIRST, id) AS first_added,
        row_number() OVER (PARTITION BY page ORDER BY date_added DESC NULLS LAST, id DESC) AS from_last
    FROM keyed
), adds AS (
    SELECT kept_id, count(DISTINCT s.id) AS adds, count(DISTINCT user_id) FILTER (user_id <> 'anonymous') AS adders
    FROM selections s JOIN placed p ON p.id = s.event_id WHERE selection_type = 'calendar' GROUP BY kept_id
)
SELECT kept_id AS id, copies, source_id, title, start_time, end_time, location, first_added AS date_added,
    coalesce(adds, 0) AS adds, coalesce(adders, 0) AS adders
FROM placed LEFT JOIN adds USING (kept_id) WHERE from_last = 1
