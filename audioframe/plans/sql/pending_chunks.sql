-- Expected chunks never sent, or whose last attempt failed.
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
                               ORDER BY attempt DESC, reply_id DESC) AS rn,
         count(*) OVER (PARTITION BY source, chunk_index) AS n_attempts
  FROM replies
), per_source AS (SELECT source, max(n_chunks) AS m FROM replies GROUP BY source),
expected AS (
  SELECT p.source, CAST(i AS INTEGER) AS chunk_index
  FROM per_source p, range(0, p.m) t(i) WHERE p.m IS NOT NULL
  UNION
  SELECT l.source, l.chunk_index FROM last l JOIN per_source p USING (source) WHERE p.m IS NULL
)
SELECT e.source, e.chunk_index,
       CASE WHEN l.source IS NULL THEN 'never_sent' ELSE l.error_kind END AS reason,
       coalesce(l.n_attempts, 0) AS attempts_so_far
FROM expected e LEFT JOIN last l
  ON l.rn = 1 AND l.source = e.source AND l.chunk_index = e.chunk_index
WHERE l.source IS NULL OR l.error_kind IS NOT NULL
