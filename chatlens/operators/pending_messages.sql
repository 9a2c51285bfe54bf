-- Each recipient's PENDING queue, oldest first.
SELECT recipient_id, id,
       CAST(row_number() OVER (PARTITION BY recipient_id ORDER BY timestamp, id) AS INTEGER)
         AS position
FROM messages WHERE status = 'PENDING'
