-- Saved recordings and links holding two or more distinct transcripts.
WITH rows AS (
  SELECT 'file' AS target, audio_path AS source, transcription FROM file_transcripts_saved
  UNION ALL
  SELECT 'remote', youtube, transcription FROM remote_transcripts_saved
), per_text AS (
  SELECT target, source, transcription, count(*) AS n FROM rows GROUP BY ALL
)
SELECT target, source, count(*) AS n_texts, sum(n) AS n_rows,
       CAST(min(length(transcription)) AS INTEGER) AS shortest_len,
       CAST(max(length(transcription)) AS INTEGER) AS longest_len
FROM per_text GROUP BY target, source HAVING count(*) >= 2
