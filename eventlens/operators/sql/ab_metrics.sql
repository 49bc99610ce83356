WITH b AS (WITH wk AS (WITH a AS (SELECT user_id, event_id, start_time, date_selected, selection_source
FROM (SELECT c.*, e.start_time,
             row_number() OVER (PARTITION BY c.user_id, c.event_id ORDER BY c.id) AS rn
      FROM (SELECT DISTINCT id, user_id, event_id, date_selected, selection_source
            FROM selections WHERE selection_type = 'calendar') c
      JOIN catalog_events e ON e.id = c.event_id
      WHERE e.start_time >= TIMESTAMP '2025-11-02 00:00:00')
WHERE rn = 1),
w AS (SELECT range AS i FROM range(0, 14))
SELECT a.user_id, CAST(DATE '2025-11-02' + CAST(7 * w.i AS INTEGER) AS DATE) AS week, count(*) AS user_adds
FROM a JOIN w ON a.start_time >= TIMESTAMP '2025-11-02 00:00:00' + to_days(CAST(7 * w.i AS INTEGER))
             AND a.start_time <= TIMESTAMP '2025-11-02 00:00:00' + to_days(CAST(7 * w.i + 7 AS INTEGER))
GROUP BY a.user_id, w.i),
arms AS (SELECT DISTINCT user_id, test_flag FROM (SELECT a.user_id, a.test_flag, a.date_added, u.recommendation_subscribed
FROM ab_assignments a JOIN accounts u ON u.id = a.user_id WHERE a.model_version = '1.1.0'))
SELECT wk.user_id, arms.test_flag, wk.week, wk.user_adds,
       CASE WHEN wk.week <= DATE '2025-11-23' THEN 'before' ELSE 'after' END AS period
FROM wk JOIN arms ON arms.user_id = wk.user_id),
arms AS (SELECT * FROM (VALUES (true), (false)) t(recs)),
agg AS (SELECT arms.recs,
          coalesce(sum(b.user_adds) FILTER (WHERE b.period = 'before'), 0) AS sum_b,
          coalesce(sum(b.user_adds) FILTER (WHERE b.period = 'after'), 0) AS sum_a,
          avg(b.user_adds) FILTER (WHERE b.period = 'before') AS mean_b,
          avg(b.user_adds) FILTER (WHERE b.period = 'after') AS mean_a,
          median(b.user_adds) FILTER (WHERE b.period = 'before') AS median_b,
          median(b.user_adds) FILTER (WHERE b.period = 'after') AS median_a
        FROM arms LEFT JOIN b ON b.test_flag = arms.recs GROUP BY arms.recs)
SELECT 'sum' AS metric, recs, CAST(sum_b AS DOUBLE) AS before, CAST(sum_a AS DOUBLE) AS after FROM agg
UNION ALL SELECT 'mean', recs, CAST(mean_b AS DOUBLE), CAST(mean_a AS DOUBLE) FROM agg
UNION ALL SELECT 'median', recs, CAST(median_b AS DOUBLE), CAST(median_a AS DOUBLE) FROM agg
