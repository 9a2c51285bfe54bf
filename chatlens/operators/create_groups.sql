-- New group rows and owner memberships from create-group requests.
WITH c AS (
  SELECT *, CASE WHEN coalesce(name, '') = '' THEN 'missing_name'
                 WHEN coalesce(owner_id, 0) NOT IN (SELECT id FROM chat_users) THEN 'unknown_owner'
            END AS reason
  FROM group_requests
), a AS (
  SELECT *, (SELECT max(id) FROM chat_groups) + row_number() OVER (ORDER BY seq) AS group_id
  FROM c WHERE reason IS NULL
)
SELECT 'group' AS kind, group_id, name, owner_id AS user_id, ts AS at, NULL::BOOLEAN AS is_admin FROM a
UNION ALL
SELECT 'member', group_id, name, owner_id, ts, TRUE FROM a
