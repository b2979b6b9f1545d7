-- Every catalog file with the folder that directly holds it.
SELECT regexp_extract(path, '^(.*/)', 1) AS folder, path AS source, length AS n_bytes
FROM audio_files
