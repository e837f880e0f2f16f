WITH documents AS (
    SELECT condition_id, TRY_CAST(params_json AS JSON) AS params FROM report_conditions
), ranges AS (
    SELECT condition_id, coalesce(params ->> 'startDate', '') AS low, coalesce(params ->> 'endDate', '') AS high
    FROM documents
    WHERE json_type(params) = 'OBJECT'
      AND coalesce(json_type(params, 'startDate'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(params, 'endDate'), 'NULL') IN ('NULL', 'VARCHAR')
), counts AS (
    SELECT condition_id, category_id,
           count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count,
           count(*) FILTER (kind = 'pay') AS pay_count
    FROM category_mentions
    JOIN ranges ON (NOT regexp_matches(low, '[^\x00-\x20]') OR date >= low)
               AND (NOT regexp_matches(high, '[^\x00-\x20]') OR date <= high)
    GROUP BY condition_id, category_id
)
SELECT condition_id,
       row_number() OVER (PARTITION BY condition_id
                          ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)::INTEGER AS rank,
       category_id, click_count, order_count, pay_count
FROM counts
QUALIFY rank <= 10
