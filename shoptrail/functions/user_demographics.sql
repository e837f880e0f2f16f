-- Each account's report segments, null where they are unknown.
SELECT user_id,
       nullif(lower(trim(gender, ' ')), '') AS gender,
       nullif(lower(trim(professional, ' ')), '') AS professional,
       CASE WHEN age BETWEEN 1 AND 120 THEN (age // 10 * 10)::VARCHAR END AS age_band
FROM user_info
