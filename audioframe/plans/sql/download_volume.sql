-- Fetch traffic per UTC day of fetching.
WITH d AS (
  SELECT url, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
         coalesce(http_status = 200, false) AS ok, octet_length(content) AS size
  FROM downloads
)
SELECT day, count(*) AS n_attempts,
       count(*) FILTER (WHERE ok) AS n_ok,
       count(DISTINCT url) AS n_links,
       count(DISTINCT url) FILTER (WHERE ok) AS n_links_ok,
       CAST(coalesce(sum(size) FILTER (WHERE ok), 0) AS BIGINT) AS n_bytes
FROM d GROUP BY day
