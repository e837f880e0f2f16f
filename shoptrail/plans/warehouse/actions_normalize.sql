SELECT date::DATE AS date, user_id, session_id, page_id, ts AS action_time, kind,
       CASE WHEN regexp_matches(search_keyword, '[^\x00-\x20]') THEN search_keyword END AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id,
       nullif(click_product_id, -1) AS click_product_id,
       CASE WHEN regexp_matches(COLUMNS('.*_ids'), '[^\x00-\x20]')
            THEN regexp_extract_all(COLUMNS('.*_ids'), '[^,]+') END,
       city_id
FROM session_actions
WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' AND TRY_CAST(date AS DATE) IS NOT NULL
