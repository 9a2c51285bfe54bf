-- Every cohort paired with every week since, counting its users with a message in that week.
WITH u AS (
  SELECT id, CAST(date_trunc('week', min(created_at)) AS DATE) AS cohort
  FROM chat_users WHERE created_at IS NOT NULL GROUP BY id
),
weeks AS (
  SELECT CAST(unnest(generate_series(
           (SELECT CAST(min(cohort) AS TIMESTAMP) FROM u),
           (SELECT CAST(date_trunc('week', max(timestamp)) AS TIMESTAMP) FROM messages), INTERVAL 7 DAY)) AS DATE) AS week
)
SELECT u.cohort, CAST(date_diff('day', u.cohort, w.week) / 7 AS INTEGER) AS weeks_since, count(*) AS users,
       count(*) FILTER (EXISTS (SELECT 1 FROM messages m WHERE m.sender_id = u.id
                                AND CAST(date_trunc('week', m.timestamp) AS DATE) = w.week)) AS active
FROM u JOIN weeks w ON w.week >= u.cohort
GROUP BY ALL
