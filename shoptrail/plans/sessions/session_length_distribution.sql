WITH bands AS (
    SELECT 'seconds' AS measure, unnest([0, 10, 60, 180, 600, 1800]) AS band_start
    UNION ALL SELECT 'actions', unnest([1, 2, 4, 10, 30, 60])
), placed AS (
    SELECT session_id, measure, max(band_start) AS band_start
    FROM session_summary JOIN bands ON band_start <= CASE measure WHEN 'seconds' THEN duration_s ELSE action_count END
    GROUP BY ALL
)
SELECT measure, band_start, count(session_id) AS session_count,
       count(session_id) / (SELECT nullif(count(*), 0) FROM session_summary) AS share
FROM bands LEFT JOIN placed USING (measure, band_start)
GROUP BY measure, band_start
