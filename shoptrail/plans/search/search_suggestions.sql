WITH popular AS (
    SELECT keyword, count(DISTINCT user_id) AS user_count FROM searches GROUP BY keyword HAVING user_count >= 3
), completions AS (
    SELECT left(keyword, unnest(generate_series(1, length(keyword)))) AS typed, keyword, user_count FROM popular
)
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY user_count DESC, keyword)::INTEGER AS rank,
       keyword, user_count
FROM completions
QUALIFY rank <= 5
