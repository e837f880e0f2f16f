SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY search_count DESC, user_count DESC, keyword)::INTEGER AS rank,
       keyword, search_count, user_count
FROM (SELECT ts::DATE AS day, keyword, count(*) AS search_count, count(DISTINCT user_id) AS user_count
      FROM searches
      WHERE ts IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 10
