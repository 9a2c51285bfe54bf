-- One welcome notice per distinct open event.
SELECT DISTINCT conn_id, user_id, 0::BIGINT AS sender_id, 0::BIGINT AS recipient_id,
       'system' AS type, 'Welcome to the chat server.' AS content, ts AS timestamp
FROM (SELECT DISTINCT * FROM conn_events WHERE kind = 'open')
