-- The counts that the ban rule looks at.
SELECT date, ad_id, user_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL
