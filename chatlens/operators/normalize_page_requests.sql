-- Page requests parsed the way the handlers parse them.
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
), r AS (
  SELECT *, CASE WHEN t IS NULL OR t <= 0 THEN 'bad_id'
                 WHEN kind = 'direct' AND t = viewer_id THEN 'self' END AS reason
  FROM p
)
SELECT seq, kind, viewer_id, CASE WHEN reason IS NULL THEN t END AS target_id,
       CASE WHEN l IS NULL OR l <= 0 THEN 50 ELSE l END AS "limit",
       b AS before_id, reason
FROM r
