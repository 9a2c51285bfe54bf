-- Every viewer's chat list, read per viewer: each message is listed once
-- for every user who sees it, then the latest per (viewer, conversation).
WITH g AS (SELECT DISTINCT id FROM chat_groups),
m AS (
  SELECT msg.id, msg.sender_id, msg.recipient_id, msg.type, msg.content,
         coalesce(msg.media_url, '') AS media_url, msg.timestamp, msg.status,
         g.id IS NOT NULL AS is_group
  FROM messages msg LEFT JOIN g ON msg.recipient_id = g.id
),
seen AS (
  SELECT gm.user_id AS viewer_id, 'group_' || CAST(m.recipient_id AS VARCHAR) AS conv_id, m.*
  FROM m JOIN group_members gm ON gm.group_id = m.recipient_id
  WHERE m.is_group
  UNION ALL
  SELECT m.sender_id, 'user_' || CAST(m.recipient_id AS VARCHAR), m.* FROM m WHERE NOT m.is_group
  UNION ALL
  SELECT m.recipient_id, 'user_' || CAST(m.sender_id AS VARCHAR), m.*
  FROM m WHERE NOT m.is_group AND m.sender_id <> m.recipient_id
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY viewer_id, conv_id
                               ORDER BY timestamp DESC, id DESC) AS rn
  FROM seen
)
SELECT viewer_id, conv_id,
       CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY timestamp DESC, id DESC) AS INTEGER)
         AS position,
       id, sender_id, recipient_id, type, content, media_url, timestamp, status
FROM top WHERE rn = 1
