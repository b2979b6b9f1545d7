-- Each distinct source routed to the fetcher or the file loader, with its media size.
WITH s AS (
  SELECT path AS source FROM audio_files
  UNION
  SELECT trim(raw, ' ' || chr(9) || chr(13)) FROM url_manifests
  WHERE trim(raw, ' ' || chr(9) || chr(13)) <> ''
), t AS (
  SELECT source, regexp_matches(source, '^(https?://)?(www\.)?(youtube\.com|youtu\.be)') AS is_link
  FROM s
), win AS (
  SELECT url, arg_max(octet_length(content), (fetched_at, fetch_id)) AS n
  FROM downloads WHERE http_status = 200 GROUP BY url
), sized AS (
  SELECT t.source, t.is_link,
         CASE WHEN t.is_link THEN w.n ELSE octet_length(f.content) END AS n_bytes
  FROM t LEFT JOIN win w ON t.is_link AND w.url = t.source
         LEFT JOIN audio_files f ON NOT t.is_link AND f.path = t.source
)
SELECT source, CASE WHEN is_link THEN 'youtube_urls' ELSE 'audio_files' END AS source_type,
       CASE WHEN is_link THEN 'fetch' ELSE 'file' END AS route,
       CAST(n_bytes AS BIGINT) AS n_bytes,
       CASE WHEN n_bytes IS NOT NULL THEN NULL
            WHEN is_link THEN 'no successful fetch' ELSE 'file not found' END AS error
FROM sized
