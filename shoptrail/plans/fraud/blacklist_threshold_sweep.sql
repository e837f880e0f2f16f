WITH peaks AS (
    SELECT user_id, max(click_count) AS peak, sum(click_count) AS clicks,
           user_id IN (SELECT user_id FROM blacklist) AS listed
    FROM daily_user_counts
    GROUP BY user_id
)
SELECT threshold::INTEGER AS threshold, count(user_id) AS flagged_users, count(*) FILTER (listed) AS listed_users,
       coalesce(sum(clicks), 0)::BIGINT AS flagged_clicks
FROM range(2, 51) thresholds (threshold) LEFT JOIN peaks ON peak >= threshold
GROUP BY ALL
