WITH baskets AS (
    SELECT row_number() OVER () AS basket, list_distinct(regexp_extract_all(order_product_ids, '[^,]+')) AS ids
    FROM typed_actions
    WHERE kind = 'order' AND len(ids) > 0
), items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) AS support FROM (SELECT basket, unnest(ids) AS id FROM baskets)
)
SELECT a.id AS product_id, b.id AS other_id, count(*) AS pair_count, count(*) / a.support AS confidence,
       count(*) / a.support / (b.support / (SELECT count(*) FROM baskets)) AS lift
FROM items a JOIN items b USING (basket)
WHERE a.id <> b.id
GROUP BY a.id, b.id, a.support, b.support
HAVING count(*) >= 3
