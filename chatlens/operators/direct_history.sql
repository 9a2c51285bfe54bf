-- One page of direct history per accepted direct request, ascending by id.
WITH p AS (
  SELECT seq, kind, viewer_id,
         CASE WHEN regexp_full_match(target_id, '[+-]?[0-9]+') THEN TRY_CAST(target_id AS BIGINT) END AS t,
         CASE WHEN regexp_full_match("limit", '[+-]?[0-9]+') THEN TRY_CAST("limit" AS BIGINT) END AS l,
         CASE WHEN regexp_full_match(before_id, '[+-]?[0-9]+')
              THEN coalesce(TRY_CAST(before_id AS BIGINT),
                            CASE WHEN before_id LIKE '-%' THEN -9223372036854775808
                                 ELSE 9223372036854775807 END)
              ELSE 0 END AS b
  FROM page_requests
), req AS (
  SELECT seq, kind, viewer_id, t AS target_id,
         CASE WHEN l IS NULL OR l <= 0 THEN 50 ELSE l END AS lim, b AS before_id,
         CASE WHEN t IS NULL OR t <= 0 THEN 'bad_id'
              WHEN kind = 'direct' AND t = viewer_id THEN 'self'
              WHEN kind = 'group' AND NOT EXISTS (
                SELECT 1 FROM group_members gm WHERE gm.group_id = t AND gm.user_id = viewer_id)
              THEN 'not_member' END AS reason
  FROM p
), hits AS (
  SELECT r.seq, m.id, r.lim,
         row_number() OVER (PARTITION BY r.seq ORDER BY m.id DESC) AS rk
  FROM req r JOIN messages m
    ON ((r.kind = 'direct' AND ((m.sender_id = r.viewer_id AND m.recipient_id = r.target_id)
                             OR (m.sender_id = r.target_id AND m.recipient_id = r.viewer_id)))
        OR (r.kind = 'group' AND m.recipient_id = r.target_id))
   AND (r.before_id <= 0 OR m.id < r.before_id)
  WHERE r.reason IS NULL
)
SELECT h.seq, h.id AS message_id,
       CAST(row_number() OVER (PARTITION BY h.seq ORDER BY h.id) AS INTEGER) AS position
FROM hits h JOIN req r USING (seq)
WHERE h.rk <= h.lim AND r.kind = 'direct'
