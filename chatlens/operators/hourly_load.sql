-- uses: socket_logs
-- Peak open sessions, users online and frames received in every hour, looked up at each possible moment.
, logs AS (SELECT ts FROM conn_events UNION ALL SELECT ts FROM frames),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', (SELECT min(opened_at) FROM sess)),
                                date_trunc('hour', (SELECT max(ts) FROM logs)), INTERVAL 1 HOUR)) AS hour
), moments AS (
  SELECT hour AS t FROM hours UNION SELECT opened_at FROM sess
), open_then AS (
  SELECT m.t, count(s.conn_id) AS n
  FROM moments m LEFT JOIN sess s ON s.opened_at <= m.t AND (s.ended_at IS NULL OR s.ended_at > m.t)
  GROUP BY m.t
)
SELECT h.hour, (SELECT max(n) FROM open_then WHERE date_trunc('hour', t) = h.hour) AS peak_open,
       (SELECT count(DISTINCT user_id) FROM sess
        WHERE opened_at < h.hour + INTERVAL 1 HOUR AND (ended_at IS NULL OR ended_at > h.hour)
          AND (ended_at IS NULL OR ended_at > opened_at)) AS users_online,
       (SELECT count(DISTINCT seq) FROM frames WHERE date_trunc('hour', ts) = h.hour) AS frames
FROM hours h
