-- Direct REST sends: first failing check, message rows for the rest.
WITH r AS (
  SELECT seq, ts, coalesce(sender_id, 0) AS s, coalesce(target_id, 0) AS t,
         coalesce(type, '') AS ty, coalesce(content, '') AS c, coalesce(media_url, '') AS mu
  FROM send_requests WHERE kind = 'direct'
), x AS (
  SELECT *, CASE WHEN s = 0 OR t = 0 THEN 'bad_id' WHEN s = t THEN 'self'
                 WHEN c = '' AND mu = '' THEN 'empty'
                 WHEN t NOT IN (SELECT id FROM chat_users) THEN 'unknown_recipient' END AS reason
  FROM r
)
SELECT seq, reason,
       CASE WHEN reason IS NULL THEN s END AS sender_id,
       CASE WHEN reason IS NULL THEN t END AS recipient_id,
       CASE WHEN reason IS NULL THEN ty END AS type,
       CASE WHEN reason IS NULL THEN c END AS content,
       CASE WHEN reason IS NULL THEN mu END AS media_url,
       CASE WHEN reason IS NULL THEN ts END AS timestamp,
       CASE WHEN reason IS NULL THEN '' END AS status
FROM x
