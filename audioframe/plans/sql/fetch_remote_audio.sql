-- Each distinct link fetched once: its latest successful attempt's media.
WITH links AS (
  SELECT DISTINCT trim(raw, ' ' || chr(9) || chr(13)) AS source FROM url_manifests
  WHERE regexp_matches(trim(raw, ' ' || chr(9) || chr(13)),
                       '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
), att AS (
  SELECT url, count(*) AS n_attempts, arg_max(http_status, (fetched_at, fetch_id)) AS last_status
  FROM downloads GROUP BY url
), win AS (
  SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
  FROM downloads WHERE http_status = 200 GROUP BY url
)
SELECT l.source, d.content, d.content_type, d.fetched_at,
       coalesce(a.n_attempts, 0) AS n_attempts, a.last_status,
       CASE WHEN d.fetch_id IS NULL THEN 'no successful fetch' END AS error
FROM links l
LEFT JOIN att a ON a.url = l.source
LEFT JOIN win w ON w.url = l.source
LEFT JOIN downloads d ON d.fetch_id = w.fetch_id
