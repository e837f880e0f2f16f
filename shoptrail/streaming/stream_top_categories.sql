SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start
                          ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INTEGER AS rank,
       category_id, click_count, order_count, pay_count
FROM (SELECT date_trunc('hour', ts) AS hour_start, category_id,
             count(*) FILTER (kind = 'click') AS click_count,
             count(*) FILTER (kind = 'order') AS order_count,
             count(*) FILTER (kind = 'pay') AS pay_count
      FROM category_mentions
      WHERE ts IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 10
