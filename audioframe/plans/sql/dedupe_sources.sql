-- Distinct sources with how often and in how many manifests they were listed.
WITH s AS (
  SELECT path AS source, CAST(NULL AS VARCHAR) AS manifest FROM audio_files
  UNION ALL
  SELECT trim(raw, ' ' || chr(9) || chr(13)), manifest FROM url_manifests
  WHERE trim(raw, ' ' || chr(9) || chr(13)) <> ''
)
SELECT source,
       CASE WHEN regexp_matches(source, '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
            THEN 'youtube_urls' ELSE 'audio_files' END AS source_type,
       count(*) AS n_listed, count(DISTINCT manifest) AS n_manifests
FROM s GROUP BY source
