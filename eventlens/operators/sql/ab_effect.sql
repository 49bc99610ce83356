WITH users AS (
    SELECT model_version, user_id, min(date_added) AS start, bool_or(test_flag) AS treated, bool_and(test_flag) AS only_treated
    FROM ab_assignments GROUP BY ALL
), adds AS (
    SELECT user_id, event_id, min(date_selected) AS added FROM selections
    WHERE selection_type = 'calendar' AND date_selected IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT model_version, user_id, treated, treated <> only_treated AS both_arms,
        count(*) FILTER (added > start AND added <= start + INTERVAL 28 DAY)
            - count(*) FILTER (added <= start AND added > start - INTERVAL 28 DAY) AS change
    FROM users LEFT JOIN adds USING (user_id) GROUP BY ALL
), arms AS (
    SELECT model_version,
        count(*) FILTER (treated AND NOT both_arms) AS treated, count(*) FILTER (NOT treated) AS control,
        count(*) FILTER (both_arms) AS both_arms,
        avg(change) FILTER (treated AND NOT both_arms) AS treated_change, avg(change) FILTER (NOT treated) AS control_change,
        sqrt(var_samp(change) FILTER (treated AND NOT both_arms) / count(*) FILTER (treated AND NOT both_arms)
            + var_samp(change) FILTER (NOT treated) / count(*) FILTER (NOT treated)) AS std_error
    FROM changes GROUP BY model_version
)
SELECT model_version, treated, control, both_arms, treated_change, control_change,
    treated_change - control_change AS effect, std_error,
    treated_change - control_change - 1.96 * std_error AS low, treated_change - control_change + 1.96 * std_error AS high
FROM arms
