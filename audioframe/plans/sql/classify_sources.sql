-- Distinct catalog paths and trimmed non-blank link-list lines, typed.
WITH s AS (
  SELECT path AS source FROM audio_files
  UNION
  SELECT trim(raw, ' ' || chr(9) || chr(13)) FROM url_manifests
  WHERE trim(raw, ' ' || chr(9) || chr(13)) <> ''
)
SELECT source,
       CASE WHEN regexp_matches(source, '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
            THEN 'youtube_urls' ELSE 'audio_files' END AS source_type
FROM s
