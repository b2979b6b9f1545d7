-- Every chunk resolved through rounds of retries, at most 4 attempts.
WITH RECURSIVE parsed AS (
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
), per_attempt AS (
  SELECT source, chunk_index, attempt,
         arg_max(error_kind, reply_id) AS error_kind, arg_max(text, reply_id) AS text,
         max(reply_id) AS rid
  FROM replies WHERE attempt BETWEEN 1 AND 4 GROUP BY source, chunk_index, attempt
), rounds(source, chunk_index, r, error_kind, text, state) AS (
  SELECT source, chunk_index, 1, error_kind, text,
         CASE WHEN error_kind IS NULL THEN 'ok'
              WHEN error_kind NOT IN ('timeout', 'rate_limited', 'server_error') THEN 'failed'
              WHEN 1 = 4 THEN 'exhausted' ELSE 'retry' END
  FROM per_attempt WHERE attempt = 1
  UNION ALL
  SELECT r.source, r.chunk_index, r.r + 1, p.error_kind, p.text,
         CASE WHEN p.attempt IS NULL THEN 'incomplete'
              WHEN p.error_kind IS NULL THEN 'ok'
              WHEN p.error_kind NOT IN ('timeout', 'rate_limited', 'server_error') THEN 'failed'
              WHEN r.r + 1 = 4 THEN 'exhausted' ELSE 'retry' END
  FROM rounds r LEFT JOIN per_attempt p
    ON p.source = r.source AND p.chunk_index = r.chunk_index AND p.attempt = r.r + 1
  WHERE r.state = 'retry'
)
SELECT source, chunk_index,
       CAST(CASE WHEN state = 'incomplete' THEN r - 1 ELSE r END AS INTEGER) AS rounds,
       state AS outcome, CASE WHEN state = 'ok' THEN text END AS text
FROM rounds WHERE state <> 'retry'
