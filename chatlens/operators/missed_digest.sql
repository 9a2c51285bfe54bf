-- uses: socket_logs
-- Per viewer and conversation, the messages that others sent after the viewer's last session.
, visit AS (
  SELECT u.id AS viewer_id, max(s.ended_at) AS last_seen
  FROM chat_users u LEFT JOIN sess s ON s.user_id = u.id
  GROUP BY u.id HAVING NOT coalesce(bool_or(s.conn_id IS NOT NULL AND s.ended_at IS NULL), false)
), seen AS (
  SELECT gm.user_id AS viewer_id, 'group_' || CAST(m.recipient_id AS VARCHAR) AS conv_id, m.*
  FROM messages m JOIN group_members gm ON gm.group_id = m.recipient_id
  WHERE m.recipient_id IN (SELECT id FROM chat_groups)
  UNION ALL
  SELECT m.recipient_id, 'user_' || CAST(m.sender_id AS VARCHAR), m.*
  FROM messages m WHERE m.recipient_id NOT IN (SELECT id FROM chat_groups)
)
SELECT s.viewer_id, s.conv_id, any_value(v.last_seen) AS last_seen, count(*) AS missed,
       arg_min(s.id, (s.timestamp, s.id)) AS first_missed_id
FROM seen s JOIN visit v ON v.viewer_id = s.viewer_id
WHERE s.sender_id <> s.viewer_id AND (v.last_seen IS NULL OR s.timestamp > v.last_seen)
GROUP BY s.viewer_id, s.conv_id
