-- uses: socket_logs
-- Group messages to every open session of members who had joined by then.
SELECT m.id AS message_id, s.conn_id, s.user_id
FROM messages m
JOIN group_members gm ON gm.group_id = m.recipient_id AND gm.joined_at <= m.timestamp
JOIN sess s ON s.user_id = gm.user_id AND s.opened_at < m.timestamp
  AND (s.ended_at IS NULL OR s.ended_at > m.timestamp)
