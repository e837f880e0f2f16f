SELECT *, user_count / sum(user_count) OVER (PARTITION BY ad_id) AS user_share
FROM (SELECT ad_id, coalesce(gender, 'unknown') AS gender, coalesce(age_band, 'unknown') AS age_band,
             count(*) AS click_count, count(DISTINCT click.user_id) AS user_count
      FROM ad_clicks click LEFT JOIN user_demographics account ON click.user_id = account.user_id::VARCHAR
      WHERE click.user_id NOT IN (SELECT user_id FROM blacklist)
      GROUP BY ALL)
