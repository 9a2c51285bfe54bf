-- Every membership of a known group, with the group's details.
SELECT gm.user_id, gm.group_id, g.name, g.owner_id, g.created_at
FROM group_members gm JOIN chat_groups g ON g.id = gm.group_id
