-- Every reference to an account whose email an older account has too.
WITH moved AS (
  SELECT u.id AS old_id, min(o.id) AS new_id
  FROM chat_users u JOIN chat_users o
    ON translate(o.email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(u.email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  WHERE u.email <> '' AND o.id < u.id GROUP BY u.id
),
refs AS (
  SELECT 'chat_users' AS "table", id AS row_id, 'id' AS "column", id AS old_id FROM chat_users
  UNION ALL SELECT 'chat_groups', id, 'owner_id', owner_id FROM chat_groups
  UNION ALL SELECT 'group_members', group_id, 'user_id', user_id FROM group_members
  UNION ALL SELECT 'messages', id, 'sender_id', sender_id FROM messages
  UNION ALL SELECT 'messages', id, 'recipient_id', recipient_id FROM messages
  WHERE recipient_id NOT IN (SELECT id FROM chat_groups)
)
SELECT refs.*, new_id FROM refs JOIN moved USING (old_id)
