-- uses: socket_logs
-- Each user's open-session count after every session start and end.
, ch AS (
  SELECT user_id, conn_id, 1 AS change, opened_at AS "at" FROM sess
  UNION ALL
  SELECT user_id, conn_id, -1, ended_at FROM sess WHERE ended_at IS NOT NULL
)
SELECT user_id, conn_id, change, "at",
       sum(change) OVER (PARTITION BY user_id ORDER BY "at", change, conn_id
                         ROWS UNBOUNDED PRECEDING) AS open_count,
       sum(change) OVER (PARTITION BY user_id ORDER BY "at", change, conn_id
                         ROWS UNBOUNDED PRECEDING) > 0 AS online
FROM ch
