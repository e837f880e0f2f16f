WITH timed AS (
    SELECT date, ad_id, user_id, epoch_ms(arrival_time) // 5000 AS batch, arrival_time >= '2024-03-14' AS is_late
    FROM ad_clicks
), cleared AS (
    SELECT user_id FROM blacklist WHERE EXISTS (SELECT * FROM timed WHERE is_late)
    EXCEPT SELECT user_id FROM timed WHERE NOT is_late GROUP BY date, ad_id, user_id HAVING count(*) >= 10
), eligible AS (
    SELECT *, count(*) OVER (PARTITION BY date, ad_id, user_id ORDER BY batch) AS so_far FROM timed
    WHERE user_id NOT IN (SELECT user_id FROM blacklist) OR is_late AND user_id IN (SELECT user_id FROM cleared)
), judged AS (
    SELECT user_id, count(*) FILTER (ban IS NULL OR batch <= ban) AS admitted, count(ban) > 0 AS offended
    FROM (SELECT *, min(batch) FILTER (so_far >= 10) OVER (PARTITION BY user_id) AS ban FROM eligible)
    GROUP BY user_id
), everyone AS (
    SELECT user_id, count(batch) AS clicks, count(batch) < count(*) AS listed
    FROM (SELECT user_id, batch FROM timed UNION ALL SELECT user_id, NULL FROM blacklist)
    GROUP BY user_id
)
SELECT user_id, user_id IN (SELECT user_id FROM cleared) AS released, coalesce(admitted, 0) AS admitted_count,
       clicks - admitted_count AS dropped_count,
       coalesce(offended, false) OR listed AND user_id NOT IN (SELECT user_id FROM cleared) AS banned
FROM everyone LEFT JOIN judged USING (user_id)
