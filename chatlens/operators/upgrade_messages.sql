-- Message rows in the current schema: missing media '' and missing status SENT.
SELECT id, sender_id, recipient_id, type, content, coalesce(media_url, '') AS media_url,
       timestamp, coalesce(status, 'SENT') AS status
FROM messages
