-- Groups of catalog files with identical non-empty bytes.
SELECT sha256(content) AS content_sha256, count(*) AS n_files, max(length) AS n_bytes,
       list_sort(list(path)) AS paths
FROM audio_files WHERE length > 0
GROUP BY sha256(content) HAVING count(*) >= 2
