SELECT session_id, max(within) AS peak_count, first(ts ORDER BY within DESC, ts) AS peak_start, count(*) AS action_count
FROM (SELECT session_id, ts,
             count(*) OVER (PARTITION BY session_id ORDER BY ts
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS within
      FROM session_actions)
GROUP BY session_id
HAVING max(within) >= 30
