-- Each view with the page and the milliseconds that follow it, both null for a session's last view.
SELECT session_id, ts, page_id, kind,
       row_number() OVER session AS position,
       lead(page_id) OVER session AS next_page,
       date_diff('millisecond', ts, lead(ts) OVER session) AS dwell_ms
FROM session_actions
WINDOW session AS (PARTITION BY session_id ORDER BY ts, page_id)
