-- Each PENDING message with the recipient's first connection opened after it.
WITH o AS (SELECT DISTINCT conn_id, user_id, ts FROM conn_events WHERE kind = 'open'),
p AS (SELECT id, recipient_id, timestamp FROM messages WHERE status = 'PENDING'),
pick AS (
  SELECT p.id, p.recipient_id, p.timestamp,
         (SELECT arg_min(o.conn_id, (o.ts, o.conn_id)) FROM o
          WHERE o.user_id = p.recipient_id AND o.ts > p.timestamp) AS conn_id
  FROM p
)
SELECT id, recipient_id, conn_id,
       CASE WHEN conn_id IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY conn_id ORDER BY timestamp, id) AS INTEGER) END AS position,
       CASE WHEN conn_id IS NOT NULL THEN 'DELIVERED' ELSE 'PENDING' END AS new_status
FROM pick
