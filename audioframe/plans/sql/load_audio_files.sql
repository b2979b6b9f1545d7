-- Bytes of every path source; an error row for paths not in the catalog.
WITH s AS (
  SELECT path AS source FROM audio_files
  UNION
  SELECT trim(raw, ' ' || chr(9) || chr(13)) FROM url_manifests
  WHERE trim(raw, ' ' || chr(9) || chr(13)) <> ''
    AND NOT regexp_matches(trim(raw, ' ' || chr(9) || chr(13)),
                           '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
)
SELECT s.source, f.content, CAST(octet_length(f.content) AS BIGINT) AS n_bytes,
       CASE WHEN f.path IS NULL THEN 'file not found' END AS error
FROM s LEFT JOIN audio_files f ON f.path = s.source
