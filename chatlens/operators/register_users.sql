-- New users from sign-ups in log order: field checks, then emails taken by stored users or
-- by an earlier accepted request; accepted rows get consecutive new ids.
WITH v AS (
  SELECT *, coalesce(email, '') AS mail,
         CASE WHEN length(coalesce(username, '')) < 3 THEN 'bad_username'
              WHEN NOT regexp_full_match(coalesce(email, ''),
                   '[^@\s\p{Z}\p{Cc}]+@[^@.\s\p{Z}\p{Cc}]+(\.[^@.\s\p{Z}\p{Cc}]+)+')
                THEN 'bad_email'
              WHEN password_len < 8 THEN 'bad_password' END AS r0
  FROM registrations
), t AS (
  SELECT *, CASE WHEN r0 IS NOT NULL THEN r0
                 WHEN mail IN (SELECT email FROM chat_users) THEN 'email_taken'
                 WHEN seq <> min(seq) FILTER (WHERE r0 IS NULL) OVER (PARTITION BY mail)
                   THEN 'email_taken' END AS reason
  FROM v
), a AS (
  SELECT *, CASE WHEN reason IS NULL THEN
           (SELECT max(id) FROM chat_users)
           + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id
  FROM t
)
SELECT id, username, email, ts AS created_at FROM a WHERE reason IS NULL
