WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                   THEN TRY_CAST(date AS DATE) END AS day,
           coalesce(click_category_id, -1) <> -1 AS has_category,
           coalesce(click_product_id, -1) <> -1 AS has_product
    FROM typed_actions
), counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (day IS NULL) AS bad_date,
           count(*) FILTER (ts IS NULL) AS bad_time,
           count(*) FILTER (day <> ts::DATE) AS date_mismatch,
           count(*) FILTER (NOT regexp_matches(coalesce(session_id, ''), '[^\x00-\x20]')) AS no_session,
           count(*) FILTER (has_category::INTEGER + len([
               field FOR field IN [order_category_ids, pay_category_ids, search_keyword]
               IF regexp_matches(field, '[^\x00-\x20]')]) >= 2) AS mixed_kinds,
           count(*) FILTER (has_category <> has_product) AS half_click,
           count(*) FILTER (len([
               ids FOR ids IN [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids]
               IF regexp_matches(ids, '[^\x00-\x20]') AND NOT regexp_full_match(ids, '\d+(,\d+)*')]) > 0) AS bad_list,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
           count(*) FILTER (city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
           count(*) FILTER (has_product AND click_product_id NOT IN (SELECT product_id FROM product_info))
               AS unknown_product,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row
    FROM dated
)
SELECT rule, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule VALUE failed_rows)
