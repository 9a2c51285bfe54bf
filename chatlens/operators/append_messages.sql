-- Accepted direct and group sends with consecutive ids above the stored maximum.
WITH r AS (
  SELECT seq, ts, kind, coalesce(sender_id, 0) AS s, coalesce(target_id, 0) AS t,
         coalesce(type, '') AS ty, coalesce(content, '') AS c, coalesce(media_url, '') AS mu
  FROM send_requests
), x AS (
  SELECT *, CASE WHEN kind = 'direct' THEN
                   CASE WHEN s = 0 OR t = 0 THEN 'bad_id' WHEN s = t THEN 'self'
                        WHEN c = '' AND mu = '' THEN 'empty'
                        WHEN t NOT IN (SELECT id FROM chat_users) THEN 'unknown_recipient' END
                 WHEN kind = 'group' THEN
                   CASE WHEN s = 0 OR t = 0 THEN 'bad_id'
                        WHEN c = '' AND mu = '' THEN 'empty'
                        WHEN NOT EXISTS (SELECT 1 FROM group_members gm WHERE gm.group_id = r.t
                                         AND gm.user_id = r.s AND gm.joined_at <= r.ts)
                          THEN 'not_member' END
                 ELSE 'unknown_kind' END AS reason
  FROM r
)
SELECT (SELECT max(id) FROM messages) + row_number() OVER (ORDER BY seq) AS id, seq,
       s AS sender_id, t AS recipient_id, ty AS type, c AS content, mu AS media_url,
       coalesce(ts, TIMESTAMPTZ '2026-04-01 00:00:00+00') AS timestamp, '' AS status
FROM x WHERE reason IS NULL
