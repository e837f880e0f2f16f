WITH baskets AS (
    SELECT row_number() OVER () AS basket, list_distinct(regexp_extract_all(order_category_ids, '[^,]+')) AS ids
    FROM typed_actions
    WHERE kind = 'order' AND len(ids) > 0
), items AS MATERIALIZED (
    SELECT basket, unnest(ids) AS id FROM baskets
), two AS (
    SELECT basket, a.id || ',' || b.id AS categories, b.id FROM items a JOIN items b USING (basket) WHERE a.id < b.id
), three AS (
    SELECT basket, categories || ',' || b.id AS categories, b.id
    FROM two a JOIN items b USING (basket) WHERE a.id < b.id
), four AS (
    SELECT categories || ',' || b.id AS categories FROM three a JOIN items b USING (basket) WHERE a.id < b.id
)
SELECT categories, set_size, count(*) AS basket_count
FROM (SELECT categories, 2 AS set_size FROM two
      UNION ALL SELECT categories, 3 FROM three
      UNION ALL SELECT categories, 4 FROM four)
GROUP BY ALL
HAVING count(*) >= 3 AND count(*) * 500 >= (SELECT count(*) FROM baskets)
