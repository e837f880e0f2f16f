WITH clicks AS (
    SELECT DISTINCT session_id, click_category_id::VARCHAR AS id, ts FROM session_actions WHERE kind = 'click'
), needed AS (
    SELECT greatest(3, (count(DISTINCT session_id) + 99) // 100) AS sessions FROM clicks
), one AS (
    SELECT session_id, id AS categories, min(ts) AS ts FROM clicks GROUP BY ALL
), two AS (
    SELECT session_id, a.categories || ',' || id AS categories, min(b.ts) AS ts
    FROM one a JOIN clicks b USING (session_id) WHERE b.ts > a.ts GROUP BY ALL
), three AS (
    SELECT session_id, a.categories || ',' || id AS categories, min(b.ts) AS ts
    FROM (SELECT * FROM two QUALIFY count(*) OVER (PARTITION BY categories) >= (SELECT sessions FROM needed)) a
    JOIN clicks b USING (session_id) WHERE b.ts > a.ts GROUP BY ALL
), four AS (
    SELECT DISTINCT session_id, a.categories || ',' || id AS categories
    FROM (SELECT * FROM three QUALIFY count(*) OVER (PARTITION BY categories) >= (SELECT sessions FROM needed)) a
    JOIN clicks b USING (session_id) WHERE b.ts > a.ts
)
SELECT categories, step_count, count(*) AS session_count
FROM (SELECT categories, 2 AS step_count FROM two
      UNION ALL SELECT categories, 3 FROM three
      UNION ALL SELECT categories, 4 FROM four)
GROUP BY ALL
HAVING count(*) >= (SELECT sessions FROM needed)
