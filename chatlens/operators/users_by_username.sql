-- One user per username (lowest id) for every username given in sign-ups.
WITH first AS (
  SELECT username, min(id) AS id FROM chat_users GROUP BY username
)
SELECT k.username, CASE WHEN f.id IS NULL THEN 'not_found' END AS reason,
       f.id, u.email, u.created_at
FROM (SELECT DISTINCT username FROM registrations WHERE username IS NOT NULL) k
LEFT JOIN first f ON f.username = k.username
LEFT JOIN chat_users u ON u.id = f.id
