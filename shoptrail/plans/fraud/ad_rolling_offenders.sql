SELECT user_id, ad_id, min(event_time) FILTER (recent >= 10) AS reached_at, max(recent) AS peak_count,
       max(that_day) >= 10 AS caught_daily
FROM (SELECT *,
             count(*) OVER (PARTITION BY user_id, ad_id ORDER BY event_ms
                            RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW) AS recent,
             count(*) OVER (PARTITION BY user_id, ad_id, date) AS that_day
      FROM ad_clicks)
GROUP BY user_id, ad_id
HAVING max(recent) >= 10
