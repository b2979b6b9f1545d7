-- Distinct saved file rows with their copy counts.
SELECT audio_path, transcription, count(*) AS n_copies
FROM file_transcripts_saved GROUP BY audio_path, transcription
