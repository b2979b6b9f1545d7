-- The 100 slowest answered requests, ties to the smaller reply_id.
WITH d AS (
  SELECT DISTINCT reply_id, source, chunk_index, attempt, http_status,
         CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000.0) AS BIGINT) AS latency_ms
  FROM recognizer_replies WHERE received_at IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY latency_ms DESC, reply_id) AS INTEGER) AS rank,
       reply_id, source, chunk_index, attempt, http_status, latency_ms
FROM d ORDER BY latency_ms DESC, reply_id LIMIT 100
