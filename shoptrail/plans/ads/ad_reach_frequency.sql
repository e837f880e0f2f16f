WITH days AS (
    SELECT ad_id, date, count(*) AS click_count,
           (SELECT count(DISTINCT user_id) FROM ad_clicks so_far
            WHERE so_far.ad_id = today.ad_id AND so_far.date <= today.date) AS reach
    FROM ad_clicks today
    GROUP BY ad_id, date
)
SELECT ad_id, date, click_count, reach - lag(reach, 1, 0) OVER ad AS new_users, reach,
       sum(click_count) OVER ad / reach AS frequency
FROM days
WINDOW ad AS (PARTITION BY ad_id ORDER BY date)
