-- Every link-list line as it is, typed by the case-sensitive link prefix rule.
SELECT line_id, raw AS source,
       CASE WHEN regexp_matches(raw, '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
            THEN 'youtube_urls' ELSE 'audio_files' END AS source_type
FROM url_manifests
