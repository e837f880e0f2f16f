-- The action table with each row's kind, and its time as ts, null unless it is real and well-formed.
SELECT *,
       CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND action_time >= '0001' THEN TRY_CAST(action_time AS TIMESTAMP) END AS ts,
       CASE WHEN click_category_id <> -1 THEN 'click'
            WHEN regexp_matches(order_category_ids, '[^\x00-\x20]') THEN 'order'
            WHEN regexp_matches(pay_category_ids, '[^\x00-\x20]') THEN 'pay'
            WHEN regexp_matches(search_keyword, '[^\x00-\x20]') THEN 'search'
            ELSE 'other' END AS kind
FROM user_visit_action
