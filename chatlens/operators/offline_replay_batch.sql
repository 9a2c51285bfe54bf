-- Welcome at position 1 on every new connection, then its replays oldest first.
WITH o AS (SELECT DISTINCT conn_id, user_id, ts FROM conn_events WHERE kind = 'open'),
p AS (SELECT id, recipient_id, timestamp FROM messages WHERE status = 'PENDING'),
pick AS (
  SELECT p.id, p.recipient_id, p.timestamp,
         (SELECT arg_min(o.conn_id, (o.ts, o.conn_id)) FROM o
          WHERE o.user_id = p.recipient_id AND o.ts > p.timestamp) AS conn_id
  FROM p
)
SELECT conn_id, 1 AS position, user_id, 'welcome' AS kind, NULL::BIGINT AS message_id FROM o
UNION ALL
SELECT conn_id, CAST(1 + row_number() OVER (PARTITION BY conn_id ORDER BY timestamp, id) AS INTEGER),
       recipient_id, 'replay', id
FROM pick WHERE conn_id IS NOT NULL
