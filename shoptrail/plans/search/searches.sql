-- The searches, with their cleaned keyword.
SELECT *, lower(regexp_replace(search_keyword, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS keyword
FROM typed_actions
WHERE kind = 'search'
