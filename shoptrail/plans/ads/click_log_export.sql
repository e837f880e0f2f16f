SELECT user_id, click_product_id AS ad_id,
       CASE WHEN ts IS NULL OR year(ts) NOT BETWEEN 1970 AND 2285 THEN 'bad_time'
            WHEN regexp_full_match(area, '[^\x00-\x20]+') AND regexp_full_match(city_name, '[^\x00-\x20]+')
                THEN 'written'
            ELSE 'bad_place' END AS status,
       CASE WHEN status = 'written' THEN concat_ws(' ', epoch_ms(ts), area, city_name, user_id, ad_id) END AS value
FROM typed_actions LEFT JOIN city_info USING (city_id)
WHERE kind = 'click' AND click_product_id <> -1
