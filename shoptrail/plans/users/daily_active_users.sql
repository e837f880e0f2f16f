WITH active AS (
    SELECT user_id, ts::DATE AS day, bool_or(kind = 'pay') AS paid FROM typed_actions WHERE ts IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, day = min(day) OVER (PARTITION BY user_id) AS is_new FROM active
)
SELECT day, count(*) AS active_users, count(*) FILTER (is_new) AS new_users, count(*) FILTER (paid) AS paying_users,
       (SELECT count(DISTINCT user_id) FROM active WHERE active.day BETWEEN marked.day - 6 AND marked.day)
           AS active_users_7d
FROM marked
GROUP BY day
