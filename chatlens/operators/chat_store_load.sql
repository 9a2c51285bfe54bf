-- uses: constraint_violations
SELECT t."table", t.rows_read,
       (SELECT count(*) FROM violations v WHERE v."table" = t."table") AS violations
FROM (
  SELECT 'chat_users' AS "table", (SELECT count(*) FROM chat_users) AS rows_read
  UNION ALL SELECT 'chat_groups', (SELECT count(*) FROM chat_groups)
  UNION ALL SELECT 'group_members', (SELECT count(*) FROM group_members)
  UNION ALL SELECT 'messages', (SELECT count(*) FROM messages)
) t
