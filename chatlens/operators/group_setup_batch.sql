-- Create-group requests, then add-member requests checked against the
-- groups and memberships as they stand after every create.
WITH c AS (
  SELECT seq, ts, coalesce(owner_id, 0) AS owner_id, name,
         CASE WHEN coalesce(name, '') = '' THEN 'missing_name'
              WHEN coalesce(owner_id, 0) NOT IN (SELECT id FROM chat_users) THEN 'unknown_owner'
         END AS reason
  FROM group_requests
), ca AS (
  SELECT *, CASE WHEN reason IS NULL THEN (SELECT max(id) FROM chat_groups)
                 + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS group_id
  FROM c
), g2 AS (
  SELECT id FROM chat_groups UNION ALL SELECT group_id FROM ca WHERE reason IS NULL
), m2 AS (
  SELECT group_id, user_id FROM group_members
  UNION ALL SELECT group_id, owner_id FROM ca WHERE reason IS NULL
), a AS (
  SELECT r.seq, coalesce(r.group_id, 0) AS group_id, coalesce(r.user_id, 0) AS user_id,
         CASE WHEN coalesce(r.group_id, 0) = 0 OR coalesce(r.user_id, 0) = 0 THEN 'bad_id'
              WHEN r.user_id NOT IN (SELECT id FROM chat_users) THEN 'unknown_user'
              WHEN r.group_id NOT IN (SELECT id FROM g2) THEN 'unknown_group'
              WHEN EXISTS (SELECT 1 FROM m2 WHERE m2.group_id = r.group_id AND m2.user_id = r.user_id)
                THEN 'already_member' END AS r0
  FROM member_requests r
), ad AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN seq <> min(seq) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY group_id, user_id)
                   THEN 'already_member' END AS reason
  FROM a
)
SELECT 'create' AS source, seq, reason, group_id, owner_id AS user_id FROM ca
UNION ALL
SELECT 'add', seq, reason, group_id, user_id FROM ad
