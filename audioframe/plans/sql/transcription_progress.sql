-- Per source: expected, seen, done and failed chunks, first send and last reply.
WITH parsed AS (
  SELECT DISTINCT * FROM recognizer_replies
), kinds AS (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'timeout'
         WHEN http_status = 429 THEN 'rate_limited'
         WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
         WHEN http_status <> 200 THEN 'client_error'
         WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
         WHEN json_extract(body, '$.transcription') IS NULL THEN 'missing_field'
    END AS error_kind
  FROM parsed
), replies AS (
  SELECT *, CASE WHEN error_kind IS NULL THEN json_extract_string(body, '$.transcription') END AS text
  FROM kinds
), last AS (
  SELECT *, row_number() OVER (PARTITION BY source, chunk_index
                               ORDER BY attempt DESC, reply_id DESC) AS rn
  FROM replies
), per_source AS (
  SELECT source, max(n_chunks) AS expected_chunks, min(sent_at) AS first_sent,
         max(received_at) AS last_received FROM replies GROUP BY source
), chunks AS (
  SELECT source, count(*) AS seen, count(*) FILTER (WHERE error_kind IS NULL) AS done
  FROM last WHERE rn = 1 GROUP BY source
)
SELECT p.source, p.expected_chunks, c.seen, c.done, c.seen - c.done AS failed,
       p.first_sent, p.last_received,
       coalesce(p.expected_chunks IS NOT NULL AND c.done = p.expected_chunks, false) AS complete
FROM per_source p JOIN chunks c USING (source)
