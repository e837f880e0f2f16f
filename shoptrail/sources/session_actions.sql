-- The actions that have both a session and a time.
SELECT * FROM typed_actions WHERE session_id IS NOT NULL AND ts IS NOT NULL
