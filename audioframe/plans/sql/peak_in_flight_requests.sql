-- Most requests open at one instant per UTC day, and the first such instant.
WITH d AS (SELECT DISTINCT reply_id, sent_at, received_at FROM recognizer_replies),
iv AS (
  SELECT epoch_us(sent_at) AS s,
         coalesce(epoch_us(received_at), epoch_us(sent_at) + 60000000) AS e
  FROM d
), pieces AS (
  SELECT s, e, day
  FROM iv, range(CAST(floor(s / 86400000000.0) AS BIGINT),
                 CAST(floor((e - 1) / 86400000000.0) AS BIGINT) + 1) t(day)
  WHERE e > s
), ev AS (
  SELECT day, greatest(s, day * 86400000000) AS t, 1 AS delta FROM pieces
  UNION ALL
  SELECT day, least(e, (day + 1) * 86400000000) AS t, -1 AS delta FROM pieces
), per AS (SELECT day, t, sum(delta) AS delta FROM ev GROUP BY day, t),
run AS (
  SELECT day, t, sum(delta) OVER (PARTITION BY day ORDER BY t ROWS UNBOUNDED PRECEDING) AS open
  FROM per
), best AS (
  SELECT day, arg_max(t, (open, -t)) AS t, max(open) AS peak
  FROM run WHERE t < (day + 1) * 86400000000 GROUP BY day
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(peak AS BIGINT) AS peak,
       timezone('UTC', make_timestamp(t)) AS peak_at
FROM best
