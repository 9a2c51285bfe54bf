-- uses: socket_logs
-- Target in force after every frame read inside its session.
SELECT seq, conn_id, target_id, is_group FROM carried
