-- Replies per outcome with the chunks and sources they cover.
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
), o AS (
  SELECT *, coalesce(error_kind, CASE WHEN text IS NULL THEN 'ok_null'
                                      WHEN text = '' THEN 'ok_empty' ELSE 'ok' END) AS outcome
  FROM replies
)
SELECT outcome, count(*) AS n_replies,
       count(DISTINCT (source, chunk_index)) AS n_chunks, count(DISTINCT source) AS n_sources,
       count(*) / (SELECT count(*) FROM replies) AS share
FROM o GROUP BY outcome
