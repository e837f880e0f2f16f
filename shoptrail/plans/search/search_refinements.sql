WITH steps AS (
    SELECT session_id, ts, keyword FROM searches WHERE session_id IS NOT NULL AND ts IS NOT NULL
    UNION ALL SELECT session_id, ts, NULL FROM session_actions WHERE kind = 'click'
)
SELECT keyword, next_keyword, count(DISTINCT session_id) AS session_count
FROM (SELECT *, lead(keyword) OVER session AS next_keyword, lead(ts) OVER session AS next_ts
      FROM steps
      WINDOW session AS (PARTITION BY session_id ORDER BY ts, keyword NULLS FIRST))
WHERE keyword <> next_keyword AND next_ts <= ts + INTERVAL 120 SECOND
GROUP BY keyword, next_keyword
