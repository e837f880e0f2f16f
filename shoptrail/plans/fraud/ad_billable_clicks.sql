WITH distinct_clicks AS (
    SELECT date, event_ms, area, city, user_id, ad_id, count(*) AS copies FROM ad_clicks GROUP BY ALL
), fraudsters AS (
    SELECT user_id FROM distinct_clicks GROUP BY user_id, ad_id, date HAVING count(*) >= 10
    UNION SELECT user_id FROM blacklist
)
SELECT date, ad_id, sum(copies)::BIGINT AS raw_count, sum(copies - 1)::BIGINT AS repeat_count,
       count(*) FILTER (user_id IN (SELECT user_id FROM fraudsters)) AS fraud_count,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM fraudsters)) AS billable_count
FROM distinct_clicks
GROUP BY date, ad_id
