-- Continues `WITH appended AS (<append_messages.sql>)`.
-- Conversations, their size and latest message, listed once for every user who sees a message.
, m AS (
  SELECT id, sender_id, recipient_id, timestamp, CAST(NULL AS VARCHAR) AS recipient_kind,
         recipient_id IN (SELECT id FROM chat_groups) AS is_group
  FROM messages
  UNION ALL
  SELECT a.id, a.sender_id, a.recipient_id, a.timestamp, CASE r.kind WHEN 'group' THEN 'group' ELSE 'user' END,
         r.kind = 'group'
  FROM appended a JOIN send_requests r USING (seq)
), seen AS (
  SELECT gm.user_id AS viewer_id, 'group_' || CAST(m.recipient_id AS VARCHAR) AS conv_id, m.*
  FROM m JOIN group_members gm ON gm.group_id = m.recipient_id WHERE m.is_group
  UNION ALL
  SELECT sender_id, 'user_' || CAST(recipient_id AS VARCHAR), m.* FROM m WHERE NOT is_group
  UNION ALL
  SELECT recipient_id, 'user_' || CAST(sender_id AS VARCHAR), m.* FROM m WHERE NOT is_group AND sender_id <> recipient_id
)
SELECT viewer_id, conv_id, count(*) OVER (PARTITION BY viewer_id, conv_id) AS messages,
       id, sender_id, recipient_id, recipient_kind, timestamp
FROM seen
QUALIFY row_number() OVER (PARTITION BY viewer_id, conv_id ORDER BY timestamp DESC, id DESC) = 1
