WITH weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, category_id,
           count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count,
           count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_mentions
    WHERE ts IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start
                                 ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank
    FROM weekly
)
SELECT this.week_start, this.category_id, this.rank::INTEGER AS rank, this.click_count,
       earlier.rank::INTEGER AS previous_rank, this.click_count - coalesce(earlier.click_count, 0) AS click_change
FROM ranked this
LEFT JOIN ranked earlier ON earlier.category_id = this.category_id AND earlier.week_start = this.week_start - 7
