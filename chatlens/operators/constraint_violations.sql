-- Every violation of the stored tables' keys, unique email, not-null rules and
-- foreign keys, plus ids that name both a user and a group and are used as recipients.
WITH violations AS (
  SELECT DISTINCT * FROM (
  SELECT 'chat_users' AS "table", 'primary_key' AS rule, 'id' AS "column", CAST(id AS VARCHAR) AS key
  FROM chat_users GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'chat_groups', 'primary_key', 'id', CAST(id AS VARCHAR) FROM chat_groups GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'group_members', 'primary_key', 'group_id,user_id',
         concat_ws(',', CAST(group_id AS VARCHAR), CAST(user_id AS VARCHAR))
  FROM group_members GROUP BY group_id, user_id HAVING count(*) > 1
  UNION ALL
  SELECT 'messages', 'primary_key', 'id', CAST(id AS VARCHAR) FROM messages GROUP BY id HAVING count(*) > 1
  UNION ALL
  SELECT 'chat_users', 'unique_email', 'email', email FROM chat_users
  WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL
  SELECT 'chat_users', 'not_null', 'id', CAST(id AS VARCHAR) FROM chat_users WHERE id IS NULL
  UNION ALL
  SELECT 'chat_users', 'not_null', 'username', CAST(id AS VARCHAR) FROM chat_users WHERE username IS NULL
  UNION ALL
  SELECT 'chat_users', 'not_null', 'email', CAST(id AS VARCHAR) FROM chat_users WHERE email IS NULL
  UNION ALL
  SELECT 'chat_users', 'not_null', 'password', CAST(id AS VARCHAR) FROM chat_users WHERE password IS NULL
  UNION ALL
  SELECT 'chat_users', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM chat_users WHERE created_at IS NULL
  UNION ALL
  SELECT 'chat_groups', 'not_null', 'id', CAST(id AS VARCHAR) FROM chat_groups WHERE id IS NULL
  UNION ALL
  SELECT 'chat_groups', 'not_null', 'name', CAST(id AS VARCHAR) FROM chat_groups WHERE name IS NULL
  UNION ALL
  SELECT 'chat_groups', 'not_null', 'owner_id', CAST(id AS VARCHAR) FROM chat_groups WHERE owner_id IS NULL
  UNION ALL
  SELECT 'chat_groups', 'not_null', 'created_at', CAST(id AS VARCHAR) FROM chat_groups WHERE created_at IS NULL
  UNION ALL
  SELECT 'group_members', 'not_null', 'group_id', concat_ws(',', CAST(group_id AS VARCHAR), CAST(user_id AS VARCHAR)) FROM group_members WHERE group_id IS NULL
  UNION ALL
  SELECT 'group_members', 'not_null', 'user_id', concat_ws(',', CAST(group_id AS VARCHAR), CAST(user_id AS VARCHAR)) FROM group_members WHERE user_id IS NULL
  UNION ALL
  SELECT 'group_members', 'not_null', 'joined_at', concat_ws(',', CAST(group_id AS VARCHAR), CAST(user_id AS VARCHAR)) FROM group_members WHERE joined_at IS NULL
  UNION ALL
  SELECT 'group_members', 'not_null', 'is_admin', concat_ws(',', CAST(group_id AS VARCHAR), CAST(user_id AS VARCHAR)) FROM group_members WHERE is_admin IS NULL
  UNION ALL
  SELECT 'messages', 'not_null', 'id', CAST(id AS VARCHAR) FROM messages WHERE id IS NULL
  UNION ALL
  SELECT 'messages', 'not_null', 'sender_id', CAST(id AS VARCHAR) FROM messages WHERE sender_id IS NULL
  UNION ALL
  SELECT 'messages', 'not_null', 'recipient_id', CAST(id AS VARCHAR) FROM messages WHERE recipient_id IS NULL
  UNION ALL
  SELECT 'messages', 'not_null', 'type', CAST(id AS VARCHAR) FROM messages WHERE type IS NULL
  UNION ALL
  SELECT 'messages', 'not_null', 'content', CAST(id AS VARCHAR) FROM messages WHERE content IS NULL
  UNION ALL
  SELECT 'messages', 'not_null', 'timestamp', CAST(id AS VARCHAR) FROM messages WHERE timestamp IS NULL
  UNION ALL
  SELECT 'messages', 'not_null', 'status', CAST(id AS VARCHAR) FROM messages WHERE status IS NULL
  UNION ALL
  SELECT 'messages', 'foreign_key', 'sender_id', CAST(id AS VARCHAR) FROM messages
  WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'chat_groups', 'foreign_key', 'owner_id', CAST(id AS VARCHAR) FROM chat_groups
  WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'group_members', 'foreign_key', 'user_id',
         concat_ws(',', CAST(group_id AS VARCHAR), CAST(user_id AS VARCHAR)) FROM group_members
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM chat_users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'group_members', 'foreign_key', 'group_id',
         concat_ws(',', CAST(group_id AS VARCHAR), CAST(user_id AS VARCHAR)) FROM group_members
  WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM chat_groups WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'messages', 'id_collision', 'recipient_id', CAST(recipient_id AS VARCHAR)
  FROM (SELECT DISTINCT recipient_id FROM messages) m
  WHERE recipient_id IN (SELECT id FROM chat_users) AND recipient_id IN (SELECT id FROM chat_groups)
  )
)
