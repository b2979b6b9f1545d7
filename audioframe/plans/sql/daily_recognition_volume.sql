-- Exact recogniser traffic per UTC day of sending.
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
), d AS (SELECT *, CAST(timezone('UTC', sent_at) AS DATE) AS day FROM replies)
SELECT day, count(*) AS n_requests, count(*) FILTER (WHERE error_kind IS NULL) AS n_ok,
       count(*) FILTER (WHERE attempt > 1) AS n_retries,
       count(*) FILTER (WHERE http_status IS NULL) AS n_timeouts,
       CAST(30 * count(DISTINCT CASE WHEN error_kind IS NULL THEN source || chr(0) || chunk_index END)
            AS BIGINT) AS audio_s
FROM d GROUP BY day
