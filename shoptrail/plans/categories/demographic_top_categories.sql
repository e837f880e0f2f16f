WITH clicks AS (
    SELECT click_category_id AS category_id,
           unnest(['gender', 'professional', 'age']) AS dimension,
           unnest([gender, professional, age_band]) AS segment
    FROM typed_actions LEFT JOIN user_demographics USING (user_id)
    WHERE kind = 'click'
), counts AS (
    SELECT dimension, coalesce(segment, 'unknown') AS segment, category_id, count(*) AS click_count
    FROM clicks
    GROUP BY ALL
)
SELECT dimension, segment,
       row_number() OVER (PARTITION BY dimension, segment ORDER BY click_count DESC, category_id)::INTEGER AS rank,
       category_id, click_count,
       click_count / sum(click_count) OVER (PARTITION BY dimension, segment)
           / sum(click_count) OVER (PARTITION BY dimension, category_id)
           * sum(click_count) OVER (PARTITION BY dimension) AS lift
FROM counts
QUALIFY rank <= 5
