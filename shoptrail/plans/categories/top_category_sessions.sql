SELECT category_id, session_id,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INTEGER AS rank,
       count(*) AS click_count
FROM category_mentions
WHERE date BETWEEN '2024-02-06' AND '2024-03-16' AND kind = 'click' AND session_id IS NOT NULL
  AND category_id IN (SELECT category_id FROM top_categories)
GROUP BY category_id, session_id
QUALIFY rank <= 10
