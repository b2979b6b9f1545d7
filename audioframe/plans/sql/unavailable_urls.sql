-- Links of the link lists that no attempt ever fetched with status 200.
WITH lines AS (
  SELECT trim(raw, ' ' || chr(9) || chr(13)) AS source FROM url_manifests
  WHERE regexp_matches(trim(raw, ' ' || chr(9) || chr(13)),
                       '^(https?://)?(www\.)?(youtube\.com|youtu\.be)')
), links AS (SELECT source, count(*) AS n_manifest_lines FROM lines GROUP BY source),
att AS (
  SELECT url, count(*) AS n_attempts,
         arg_max(http_status, (fetched_at, fetch_id)) AS last_status,
         bool_or(http_status = 200) AS any_ok
  FROM downloads GROUP BY url
)
SELECT l.source, coalesce(a.n_attempts, 0) AS n_attempts, a.last_status, l.n_manifest_lines
FROM links l LEFT JOIN att a ON a.url = l.source
WHERE NOT coalesce(a.any_ok, false)
