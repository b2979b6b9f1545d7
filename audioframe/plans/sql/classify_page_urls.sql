-- The source type of every page address as stored; null for a null address.
SELECT page_id, url,
       CASE WHEN url IS NULL THEN NULL
            WHEN regexp_matches(url, '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
            THEN 'youtube_urls' ELSE 'audio_files' END AS source_type
FROM pages
