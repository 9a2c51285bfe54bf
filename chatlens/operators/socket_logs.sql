-- Shared reading of the socket logs, row by row: frame classes, sessions,
-- carried targets, resolved and routed frames.  Each socket query appends
-- its own final SELECT to these views.
WITH f AS (SELECT DISTINCT seq, conn_id, user_id, ts, payload FROM frames),
e AS (SELECT DISTINCT seq, conn_id, user_id, ts, kind FROM conn_events),
fj AS (
  SELECT *, strlen(payload) > 512 AS big,
         strlen(payload) <= 512 AND json_valid(payload) AS jv
  FROM f
),
fo AS (
  SELECT *, CASE WHEN jv THEN json_type(payload) END AS jt,
         CASE WHEN jv AND json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS ks
  FROM fj
),
fk AS (
  SELECT *,
    '$."' || [k FOR k IN ks IF lower(k) = 'id'][-1] || '"' AS p_id,
    '$."' || [k FOR k IN ks IF lower(k) = 'sender_id'][-1] || '"' AS p_sender,
    '$."' || [k FOR k IN ks IF lower(k) = 'recipient_id'][-1] || '"' AS p_recipient,
    '$."' || [k FOR k IN ks IF lower(k) = 'group_id'][-1] || '"' AS p_group,
    '$."' || [k FOR k IN ks IF lower(k) = 'type'][-1] || '"' AS p_type,
    '$."' || [k FOR k IN ks IF lower(k) = 'content'][-1] || '"' AS p_content,
    '$."' || [k FOR k IN ks IF lower(k) = 'media_url'][-1] || '"' AS p_media,
    '$."' || [k FOR k IN ks IF lower(k) = 'timestamp'][-1] || '"' AS p_time,
    '$."' || [k FOR k IN ks IF lower(k) = 'user_id'][-1] || '"' AS p_cuser
  FROM fo
),
fv AS (
  SELECT *,
    CASE WHEN jt = 'OBJECT' THEN coalesce(list_contains(ks, 'action') AND json_type(payload, '$.action') = 'VARCHAR'
             AND json_extract_string(payload, '$.action') = 'set_recipient', FALSE) END AS is_cmd,
    CASE WHEN jt = 'OBJECT' THEN (p_id IS NULL OR json_type(payload, p_id) = 'NULL'
       OR TRY_CAST(json_extract_string(payload, p_id) AS BIGINT) IS NOT NULL
          AND json_type(payload, p_id) IN ('BIGINT', 'UBIGINT'))
    AND (p_sender IS NULL OR json_type(payload, p_sender) = 'NULL'
       OR TRY_CAST(json_extract_string(payload, p_sender) AS BIGINT) IS NOT NULL
          AND json_type(payload, p_sender) IN ('BIGINT', 'UBIGINT'))
    AND (p_recipient IS NULL OR json_type(payload, p_recipient) = 'NULL'
       OR TRY_CAST(json_extract_string(payload, p_recipient) AS BIGINT) IS NOT NULL
          AND json_type(payload, p_recipient) IN ('BIGINT', 'UBIGINT'))
    AND (p_group IS NULL OR json_type(payload, p_group) = 'NULL'
       OR TRY_CAST(json_extract_string(payload, p_group) AS BIGINT) IS NOT NULL
          AND json_type(payload, p_group) IN ('BIGINT', 'UBIGINT'))
    AND (p_type IS NULL OR json_type(payload, p_type) IN ('NULL', 'VARCHAR'))
    AND (p_content IS NULL OR json_type(payload, p_content) IN ('NULL', 'VARCHAR'))
    AND (p_media IS NULL OR json_type(payload, p_media) IN ('NULL', 'VARCHAR'))
    AND (p_time IS NULL OR json_type(payload, p_time) = 'NULL'
       OR json_type(payload, p_time) = 'VARCHAR'
          AND regexp_full_match(json_extract_string(payload, p_time),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
          AND TRY_CAST(json_extract_string(payload, p_time) AS TIMESTAMPTZ) IS NOT NULL) END AS typed_ok,
    CASE WHEN jt = 'OBJECT' THEN CASE WHEN json_type(payload, p_type) = 'VARCHAR' THEN json_extract_string(payload, p_type)
         ELSE '' END END AS m_type,
    CASE WHEN jt = 'OBJECT' THEN CASE WHEN json_type(payload, p_content) = 'VARCHAR' THEN json_extract_string(payload, p_content)
         ELSE '' END END AS m_content,
    CASE WHEN jt = 'OBJECT' THEN CASE WHEN json_type(payload, p_media) = 'VARCHAR' THEN json_extract_string(payload, p_media)
         ELSE '' END END AS m_media,
    CASE WHEN jt = 'OBJECT' THEN coalesce(CASE WHEN json_type(payload, p_recipient) IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(payload, p_recipient) AS BIGINT) END, 0) END AS m_recipient,
    CASE WHEN jt = 'OBJECT' THEN coalesce(CASE WHEN json_type(payload, p_group) IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(payload, p_group) AS BIGINT) END, 0) END AS m_group,
    CASE WHEN jt = 'OBJECT' THEN coalesce(CASE WHEN json_type(payload, p_cuser) IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(payload, p_cuser) AS BIGINT) END, 0) END AS c_user
  FROM fk
),
cls AS (
  SELECT seq, conn_id, user_id, ts, payload, m_type, m_content, m_media, m_recipient, m_group,
         coalesce(c_user, 0) AS c_user, coalesce(m_group, 0) AS c_group,
         CASE WHEN big THEN 'oversize'
              WHEN NOT jv THEN 'raw'
              WHEN jt = 'NULL' THEN 'no_type'
              WHEN jt <> 'OBJECT' THEN 'raw'
              WHEN is_cmd THEN 'command'
              WHEN NOT typed_ok THEN 'raw'
              WHEN m_type = '' THEN 'no_type'
              ELSE 'structured' END AS class
  FROM fv
),
op AS (
  SELECT conn_id, arg_min(user_id, seq) AS user_id, min(seq) AS open_seq,
         arg_min(ts, seq) AS opened_at
  FROM e WHERE kind = 'open' GROUP BY conn_id
),
cl AS (
  SELECT o.conn_id, min(x.seq) AS c_seq, arg_min(x.ts, x.seq) AS c_ts
  FROM op o JOIN e x ON x.conn_id = o.conn_id AND x.kind = 'close' AND x.seq > o.open_seq
  GROUP BY o.conn_id
),
ov AS (
  SELECT o.conn_id, min(x.seq) AS x_seq, arg_min(x.ts, x.seq) AS x_ts
  FROM op o JOIN f x ON x.conn_id = o.conn_id AND strlen(x.payload) > 512 AND x.seq > o.open_seq
  GROUP BY o.conn_id
),
live AS (
  SELECT conn_id, open_seq AS seq, opened_at AS ts FROM op
  UNION ALL
  SELECT x.conn_id, x.seq, x.ts FROM op o
  JOIN e x ON x.conn_id = o.conn_id AND x.kind = 'pong' AND x.seq > o.open_seq
),
gap AS (
  SELECT conn_id, min(ts + INTERVAL 60 SECOND) AS deadline
  FROM (SELECT *, lead(ts) OVER (PARTITION BY conn_id ORDER BY seq) AS nts FROM live)
  WHERE nts IS NULL OR nts >= ts + INTERVAL 60 SECOND
  GROUP BY conn_id
),
log_end AS (SELECT max(ts) AS t FROM (SELECT ts FROM conn_events UNION ALL SELECT ts FROM frames)),
cand AS (
  SELECT op.*, cl.c_seq, cl.c_ts, ov.x_seq, ov.x_ts,
         CASE WHEN gap.deadline <= (SELECT t FROM log_end) THEN gap.deadline END AS t_out
  FROM op LEFT JOIN cl USING (conn_id) LEFT JOIN ov USING (conn_id) LEFT JOIN gap USING (conn_id)
),
sess0 AS (
  SELECT *, CASE WHEN t_out IS NOT NULL AND (c_ts IS NULL OR t_out <= c_ts)
                      AND (x_ts IS NULL OR t_out <= x_ts) THEN 'timeout'
                 WHEN c_seq IS NOT NULL AND (x_seq IS NULL OR c_seq < x_seq) THEN 'close'
                 WHEN x_seq IS NOT NULL THEN 'oversize' END AS end_reason
  FROM cand
),
sess AS (
  SELECT conn_id, user_id, open_seq, opened_at,
         CASE end_reason WHEN 'close' THEN c_seq WHEN 'oversize' THEN x_seq END AS end_seq,
         CASE end_reason WHEN 'close' THEN c_ts WHEN 'oversize' THEN x_ts
                         WHEN 'timeout' THEN t_out END AS ended_at,
         end_reason
  FROM sess0
),
insess AS (
  SELECT c.* FROM cls c JOIN sess s ON s.conn_id = c.conn_id AND s.open_seq < c.seq
    AND (s.ended_at IS NULL OR (s.end_seq IS NOT NULL AND s.end_seq > c.seq)
         OR (s.end_seq IS NULL AND c.ts < s.ended_at))
),
carried AS (
  SELECT *,
    last_value(CASE WHEN class = 'command' AND (c_user <> 0 OR c_group <> 0)
                    THEN CASE WHEN c_user <> 0 THEN c_user ELSE c_group END END IGNORE NULLS)
      OVER (PARTITION BY conn_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS target_id,
    last_value(CASE WHEN class = 'command' AND (c_user <> 0 OR c_group <> 0)
                    THEN c_user = 0 END IGNORE NULLS)
      OVER (PARTITION BY conn_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS is_group
  FROM insess
),
res0 AS (
  SELECT seq, conn_id, user_id AS sender_id, ts AS timestamp,
         CASE WHEN class = 'structured' AND m_group <> 0 THEN m_group
              WHEN class = 'structured' AND m_recipient <> 0 THEN m_recipient
              ELSE target_id END AS rcpt,
         CASE WHEN class = 'structured' AND m_group <> 0 THEN m_group
              WHEN class = 'structured' AND m_recipient <> 0 THEN 0
              WHEN is_group THEN target_id ELSE 0 END AS grp,
         CASE WHEN class = 'structured' THEN m_type ELSE 'text' END AS type,
         CASE WHEN class = 'structured' THEN m_content ELSE payload END AS content,
         CASE WHEN class = 'structured' THEN m_media ELSE '' END AS media_url
  FROM carried WHERE class IN ('structured', 'raw')
),
resolved AS (
  SELECT seq, conn_id, sender_id,
         rcpt AS recipient_id, CASE WHEN rcpt IS NOT NULL THEN grp END AS group_id,
         type, content, media_url, timestamp, type <> 'typing' AS stored,
         CASE WHEN rcpt IS NULL THEN 'no_recipient' END AS reason
  FROM res0
),
routed AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM group_members gm WHERE gm.group_id = r.recipient_id
                                AND gm.joined_at <= r.timestamp) THEN 'group' ELSE 'direct' END AS route
  FROM resolved r WHERE r.recipient_id IS NOT NULL
),
statuses AS (
  SELECT r.*, CASE WHEN r.route = 'group' THEN 'SENT'
                   WHEN EXISTS (SELECT 1 FROM sess s WHERE s.user_id = r.recipient_id
                                AND s.open_seq < r.seq
                                AND (s.ended_at IS NULL OR (s.end_seq IS NOT NULL AND s.end_seq > r.seq)
                                     OR (s.end_seq IS NULL AND r.timestamp < s.ended_at)))
                     THEN 'SENT' ELSE 'PENDING' END AS status
  FROM routed r WHERE r.stored
)
