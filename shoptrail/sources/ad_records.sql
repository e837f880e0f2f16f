-- Every record of the ad log, split into its fields and classified.
SELECT *,
       CASE WHEN coalesce(rtrim(value, ' '), '') = '' THEN 'empty'
            WHEN len(fields) < 5 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time'
            ELSE 'ok' END AS status
FROM (SELECT * REPLACE (make_timestamp(epoch_us(arrival_time)) AS arrival_time),
             string_split(rtrim(value, ' '), ' ') AS fields
      FROM ads_log)
