-- uses: socket_logs
-- Direct messages: echo to the sender's open sessions, copy to the recipient's.
, dm AS (
  SELECT * FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM group_members gm WHERE gm.group_id = m.recipient_id AND gm.joined_at <= m.timestamp)
), aud AS (
  SELECT id, timestamp, sender_id AS u, 'echo' AS role FROM dm WHERE sender_id <> recipient_id
  UNION ALL
  SELECT id, timestamp, recipient_id, 'copy' FROM dm
)
SELECT a.id AS message_id, s.conn_id, s.user_id, a.role
FROM aud a JOIN sess s ON s.user_id = a.u AND s.opened_at < a.timestamp
  AND (s.ended_at IS NULL OR s.ended_at > a.timestamp)
