-- For every user, each other user they exchanged text or image messages
-- with, with the latest such message (timestamp, then higher id).
WITH m AS (
  SELECT * FROM messages WHERE type IN ('text', 'image') AND sender_id <> recipient_id
),
both_ways AS (
  SELECT sender_id AS viewer_id, recipient_id AS user_id, * FROM m
  UNION ALL
  SELECT recipient_id AS viewer_id, sender_id AS user_id, * FROM m
),
top AS (
  SELECT b.*, row_number() OVER (PARTITION BY viewer_id, user_id
                                 ORDER BY timestamp DESC, id DESC) AS rn
  FROM both_ways b
  WHERE viewer_id IN (SELECT id FROM chat_users)
)
SELECT t.viewer_id, t.user_id, u.username, u.email, u.created_at,
       t.content AS last_message_content, t.timestamp AS last_message_timestamp,
       t.sender_id AS last_message_sender_id,
       CAST(row_number() OVER (PARTITION BY t.viewer_id
            ORDER BY t.timestamp DESC, u.username ASC, t.user_id) AS INTEGER)
         AS position
FROM top t JOIN chat_users u ON u.id = t.user_id
WHERE t.rn = 1
