SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INTEGER AS rank, *
FROM (SELECT category_id,
             count(*) FILTER (kind = 'click') AS click_count,
             count(*) FILTER (kind = 'order') AS order_count,
             count(*) FILTER (kind = 'pay') AS pay_count
      FROM category_mentions
      WHERE date BETWEEN '2024-02-06' AND '2024-03-16'
      GROUP BY category_id)
QUALIFY rank <= 10
