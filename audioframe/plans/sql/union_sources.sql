-- Directory listing followed by link-list sources, every duplicate kept.
WITH s AS (
  SELECT 'directory' AS origin, path AS source FROM audio_files
  UNION ALL
  SELECT 'manifest', trim(raw, ' ' || chr(9) || chr(13)) FROM url_manifests
  WHERE trim(raw, ' ' || chr(9) || chr(13)) <> ''
)
SELECT origin, source,
       CASE WHEN regexp_matches(source, '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
            THEN 'youtube_urls' ELSE 'audio_files' END AS source_type
FROM s
