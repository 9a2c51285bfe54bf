-- Profile of every id used as a message recipient, or not_found.
SELECT k.key, CASE WHEN u.id IS NULL THEN 'not_found' END AS reason,
       u.id, u.username, u.email, u.created_at
FROM (SELECT DISTINCT recipient_id AS key FROM messages) k
LEFT JOIN chat_users u ON u.id = k.key
