-- Add-member requests checked in order; accepted ones become memberships.
WITH c AS (
  SELECT r.seq, r.ts, r.group_id, r.user_id,
         CASE WHEN r.group_id = 0 OR r.user_id = 0 THEN 'bad_id'
              WHEN r.user_id NOT IN (SELECT id FROM chat_users) THEN 'unknown_user'
              WHEN r.group_id NOT IN (SELECT id FROM chat_groups) THEN 'unknown_group'
              WHEN EXISTS (SELECT 1 FROM group_members gm
                           WHERE gm.group_id = r.group_id AND gm.user_id = r.user_id)
                THEN 'already_member' END AS r0
  FROM member_requests r
), d AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN seq <> min(seq) FILTER (WHERE r0 IS NULL)
                            OVER (PARTITION BY group_id, user_id) THEN 'already_member' END AS reason
  FROM c
)
SELECT seq, reason, group_id, user_id, CASE WHEN reason IS NULL THEN ts END AS joined_at,
       CASE WHEN reason IS NULL THEN FALSE END AS is_admin
FROM d
