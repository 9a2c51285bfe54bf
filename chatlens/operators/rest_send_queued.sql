-- uses: socket_logs
-- REST sends with offline queueing: direct sends to offline recipients stored PENDING.
, sr AS (
  SELECT seq, ts, kind, coalesce(sender_id, 0) AS s, coalesce(target_id, 0) AS t,
         coalesce(content, '') AS c, coalesce(media_url, '') AS mu
  FROM send_requests
), sx AS (
  SELECT *, CASE WHEN kind = 'direct' THEN
                   CASE WHEN s = 0 OR t = 0 THEN 'bad_id' WHEN s = t THEN 'self'
                        WHEN c = '' AND mu = '' THEN 'empty'
                        WHEN t NOT IN (SELECT id FROM chat_users) THEN 'unknown_recipient' END
                 ELSE
                   CASE WHEN s = 0 OR t = 0 THEN 'bad_id'
                        WHEN c = '' AND mu = '' THEN 'empty'
                        WHEN NOT EXISTS (SELECT 1 FROM group_members gm WHERE gm.group_id = sr.t
                                         AND gm.user_id = sr.s AND gm.joined_at <= sr.ts)
                          THEN 'not_member' END END AS reason
  FROM sr
), acc AS (
  SELECT *, (SELECT max(id) FROM messages) + row_number() OVER (ORDER BY seq) AS message_id
  FROM sx WHERE reason IS NULL
)
SELECT sx.seq, sx.reason, acc.message_id,
       CASE WHEN acc.seq IS NULL THEN NULL
            WHEN acc.kind = 'group' THEN 'SENT'
            WHEN EXISTS (SELECT 1 FROM sess s WHERE s.user_id = acc.t AND
                         s.open_seq < acc.seq AND (s.ended_at IS NULL
                         OR (s.end_seq IS NOT NULL AND s.end_seq > acc.seq)
                         OR (s.end_seq IS NULL AND acc.ts < s.ended_at))) THEN 'SENT'
            ELSE 'PENDING' END AS status
FROM sx LEFT JOIN acc USING (seq)
