-- uses: socket_logs
-- One session per opened connection.
SELECT conn_id, user_id, open_seq, opened_at, end_seq, ended_at, end_reason FROM sess
