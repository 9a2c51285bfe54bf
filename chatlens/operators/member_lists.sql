-- Ascending member ids of every group named in add-member requests.
SELECT k.group_id, CASE WHEN k.group_id = 0 THEN 'bad_id' END AS reason,
       CASE WHEN k.group_id <> 0 AND k.group_id IN (SELECT id FROM chat_groups)
            THEN coalesce((SELECT list_sort(list(DISTINCT gm.user_id)) FROM group_members gm
                           WHERE gm.group_id = k.group_id), []) END AS member_ids
FROM (SELECT DISTINCT group_id FROM member_requests) k
