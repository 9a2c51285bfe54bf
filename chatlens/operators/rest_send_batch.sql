-- uses: socket_logs
-- REST sends: reason, new message id and the number of open connections reached.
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
), dl AS (
  SELECT a.seq, s.conn_id FROM acc a
  JOIN group_members gm ON a.kind = 'group' AND gm.group_id = a.t AND gm.joined_at <= a.ts
  JOIN sess s ON s.user_id = gm.user_id AND s.open_seq < a.seq AND (s.ended_at IS NULL OR (s.end_seq IS NOT NULL AND s.end_seq > a.seq)
       OR (s.end_seq IS NULL AND a.ts < s.ended_at))
  UNION ALL
  SELECT a.seq, s.conn_id FROM acc a
  JOIN sess s ON a.kind = 'direct' AND s.user_id IN (a.s, a.t) AND s.open_seq < a.seq AND (s.ended_at IS NULL OR (s.end_seq IS NOT NULL AND s.end_seq > a.seq)
       OR (s.end_seq IS NULL AND a.ts < s.ended_at))
)
SELECT sx.seq, sx.reason, acc.message_id,
       (SELECT count(*) FROM dl WHERE dl.seq = sx.seq) AS deliveries
FROM sx LEFT JOIN acc USING (seq)
