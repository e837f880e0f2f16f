WITH hours AS (
    SELECT ad_id, date_trunc('hour', event_time) AS hour_start, count(*) AS click_count FROM ad_clicks GROUP BY ALL
), compared AS (
    SELECT *, coalesce(sum(click_count) OVER day_before, 0) AS earlier
    FROM hours
    WINDOW day_before AS (PARTITION BY ad_id ORDER BY hour_start
                          RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT ad_id, hour_start, click_count, earlier / 24 AS baseline
FROM compared
WHERE hour_start >= (SELECT min(arrival_time) FROM ad_records) + INTERVAL 24 HOUR
  AND click_count >= 10 AND click_count * 24 >= earlier * 5
