WITH RECURSIVE logins AS (
    SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE regexp_matches(session_id, '[^\x00-\x20]')
), links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS onward FROM logins a JOIN logins b USING (session_id)
), reach (user_id, reached) AS (
    SELECT DISTINCT user_id, user_id FROM user_visit_action
    UNION
    SELECT user_id, onward FROM reach JOIN links USING (reached)
)
SELECT user_id, min(reached) AS identity_id, count(*) AS identity_size FROM reach GROUP BY user_id
