SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS action_count,
       count(*) FILTER (kind = 'order') AS order_count,
       count(DISTINCT session_id) AS session_count,
       first(city_id ORDER BY ts DESC, city_id DESC) FILTER (city_id IS NOT NULL) AS last_city_id
FROM typed_actions
WHERE ts IS NOT NULL
GROUP BY user_id
