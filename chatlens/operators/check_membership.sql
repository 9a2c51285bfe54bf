-- Group sends marked allowed or not_member by the sender's membership.
SELECT s.seq, gm.user_id IS NOT NULL AS allowed,
       CASE WHEN gm.user_id IS NULL THEN 'not_member' END AS reason
FROM send_requests s
LEFT JOIN group_members gm ON gm.group_id = s.target_id AND gm.user_id = s.sender_id
WHERE s.kind = 'group'
