-- The group of every group id named in add-member requests.
SELECT k.key, g.id, g.name, g.owner_id, g.created_at
FROM (SELECT DISTINCT group_id AS key FROM member_requests) k
LEFT JOIN chat_groups g ON g.id = k.key
