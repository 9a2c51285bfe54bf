-- uses: socket_logs
-- Typing notices to open sessions: group members but the sender, or the recipient.
SELECT t.seq, s.conn_id, s.user_id, t.group_id
FROM routed t
JOIN group_members gm ON t.route = 'group' AND gm.group_id = t.recipient_id
  AND gm.joined_at <= t.timestamp AND gm.user_id <> t.sender_id
JOIN sess s ON s.user_id = gm.user_id AND s.open_seq < t.seq
  AND (s.ended_at IS NULL OR (s.end_seq IS NOT NULL AND s.end_seq > t.seq)
       OR (s.end_seq IS NULL AND t.timestamp < s.ended_at))
WHERE t.type = 'typing'
UNION ALL
SELECT t.seq, s.conn_id, s.user_id, t.group_id
FROM routed t
JOIN sess s ON t.route = 'direct' AND s.user_id = t.recipient_id AND s.open_seq < t.seq
  AND (s.ended_at IS NULL OR (s.end_seq IS NOT NULL AND s.end_seq > t.seq)
       OR (s.end_seq IS NULL AND t.timestamp < s.ended_at))
WHERE t.type = 'typing'
