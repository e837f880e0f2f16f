SELECT category_id,
       count(*) FILTER (clicked) AS click_sessions,
       count(*) FILTER (ordered) AS order_sessions,
       count(*) FILTER (paid) AS pay_sessions,
       avg(ordered::INTEGER) FILTER (clicked) AS order_rate,
       avg(paid::INTEGER) FILTER (ordered) AS pay_rate
FROM (SELECT category_id, session_id,
             bool_or(kind = 'click') AS clicked, bool_or(kind = 'order') AS ordered, bool_or(kind = 'pay') AS paid
      FROM category_mentions
      WHERE session_id IS NOT NULL
      GROUP BY ALL)
GROUP BY category_id
