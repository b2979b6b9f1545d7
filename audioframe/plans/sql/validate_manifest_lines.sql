-- Every link-list line with its trimmed value and status.
WITH v AS (SELECT line_id, manifest, line_no, trim(raw, ' ' || chr(9) || chr(13)) AS value
           FROM url_manifests)
SELECT line_id, manifest, line_no, value,
  CASE WHEN value = '' THEN 'blank'
       WHEN (length(value) - length(replace(value, 'youtube.com', ''))) / 11
          + (length(value) - length(replace(value, 'youtu.be', ''))) / 8 > 1 THEN 'glued'
       WHEN regexp_matches(value, '^(https?://)?(www\.)?(youtube\.com|youtu\.be)') THEN 'link'
       ELSE 'path' END AS status
FROM v
