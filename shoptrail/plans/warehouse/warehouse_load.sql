WITH documents AS (
    SELECT 'user_visit_action' AS table_name, to_json(record) AS document FROM user_visit_action record
    UNION ALL SELECT 'user_info', to_json(record) FROM user_info record
    UNION ALL SELECT 'product_info', to_json(record) FROM product_info record
    UNION ALL SELECT 'city_info', to_json(record) FROM city_info record
)
SELECT table_name, column_name, ordinal_position::INTEGER AS position, count(document) AS row_count,
       count(document) - count(document ->> column_name) AS null_count,
       count(DISTINCT document ->> column_name) AS distinct_count
FROM information_schema.columns LEFT JOIN documents USING (table_name)
WHERE table_name IN ('user_visit_action', 'user_info', 'product_info', 'city_info')
GROUP BY ALL
