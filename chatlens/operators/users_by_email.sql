-- Exact, case-sensitive email lookup for every email given in sign-ups.
SELECT k.email, CASE WHEN u.id IS NULL THEN 'not_found' END AS reason,
       u.id, u.username, u.created_at
FROM (SELECT DISTINCT email FROM registrations WHERE email IS NOT NULL) k
LEFT JOIN chat_users u ON u.email = k.email
