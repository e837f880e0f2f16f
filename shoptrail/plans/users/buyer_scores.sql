SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY pay_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY unit_count) - 1) // count(*) OVER ())::INTEGER AS volume_score
FROM (SELECT user_id, max(ts) AS last_paid, count(*) AS pay_count,
             coalesce(sum(len(regexp_extract_all(pay_product_ids, '[^,]+'))), 0)::BIGINT AS unit_count
      FROM typed_actions
      WHERE ts IS NOT NULL AND kind = 'pay'
      GROUP BY user_id)
