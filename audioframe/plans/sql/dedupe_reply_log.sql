-- One row per distinct reply_id.
SELECT DISTINCT reply_id, source, chunk_index, n_chunks, attempt, sent_at, received_at,
       http_status, body
FROM recognizer_replies
