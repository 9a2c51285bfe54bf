-- All users without the password, numbered by username bytewise, then id.
SELECT id, username, email, created_at,
       row_number() OVER (ORDER BY username, id) AS position
FROM chat_users
