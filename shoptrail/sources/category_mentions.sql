-- One row for every category that a click, order or payment names.
SELECT *
FROM (SELECT *, unnest(CASE kind WHEN 'click' THEN [click_category_id::VARCHAR]
                                 WHEN 'order' THEN string_split(order_category_ids, ',')
                                 WHEN 'pay' THEN string_split(pay_category_ids, ',') END) AS category_id
      FROM typed_actions)
WHERE category_id <> ''
