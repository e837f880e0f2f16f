WITH marked AS (
    SELECT user_id, session_id, ts,
           coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECOND, true) AS opens
    FROM typed_actions
    WHERE ts IS NOT NULL
)
SELECT user_id, visit_number, min(ts) AS start_time, max(ts) AS end_time, count(*) AS action_count,
       count(DISTINCT session_id) AS session_count
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts)::INTEGER AS visit_number FROM marked)
GROUP BY ALL
