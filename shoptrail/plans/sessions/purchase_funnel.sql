WITH searches AS (
    SELECT session_id, ts, kind, min(ts) FILTER (kind = 'search') OVER (PARTITION BY session_id) AS searched
    FROM session_actions
), clicks AS (
    SELECT *, min(ts) FILTER (kind = 'click' AND ts >= searched) OVER (PARTITION BY session_id) AS clicked FROM searches
), ordering AS (
    SELECT *, min(ts) FILTER (kind = 'order' AND ts >= clicked) OVER (PARTITION BY session_id) AS ordered FROM clicks
), sessions AS (
    SELECT session_id, searched, clicked, ordered, min(ts)::DATE AS day,
           min(ts) FILTER (kind = 'pay' AND ts >= ordered) AS paid
    FROM ordering
    GROUP BY ALL
)
SELECT day, count(*) AS session_count, count(searched) AS searched, count(clicked) AS clicked,
       count(ordered) AS ordered, count(paid) AS paid
FROM sessions
GROUP BY day
