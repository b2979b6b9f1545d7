-- Non-blank link-list lines trimmed of spaces, tabs and CR; duplicates kept.
SELECT manifest, line_no, trim(raw, ' ' || chr(9) || chr(13)) AS source
FROM url_manifests
WHERE trim(raw, ' ' || chr(9) || chr(13)) <> ''
