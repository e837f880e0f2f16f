SELECT user_id,
       CASE WHEN count(date) = 0 THEN 'listed' WHEN count(date) = count(*) THEN 'new' ELSE 'both' END AS origin,
       count(date) AS offence_count, min(date) AS first_offence
FROM (SELECT user_id, date FROM daily_user_counts WHERE click_count >= 10
      UNION ALL SELECT user_id, NULL FROM blacklist)
GROUP BY user_id
