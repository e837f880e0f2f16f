SELECT page_id, (sum(dwell_ms) // count(*))::BIGINT AS avg_dwell_ms
FROM (SELECT page_id,
             date_diff('millisecond', ts, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, page_id)) AS dwell_ms
      FROM session_actions
      WHERE date BETWEEN '2024-02-06' AND '2024-03-16')
WHERE dwell_ms IS NOT NULL
GROUP BY page_id
