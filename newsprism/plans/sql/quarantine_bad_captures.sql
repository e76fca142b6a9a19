-- Usable captures and quarantined ones with the first failing reason.
WITH d AS (SELECT DISTINCT capture_id, url, status, html FROM captures),
r AS (
  SELECT capture_id, url, status,
         CASE WHEN status IS NULL THEN 'no_response'
              WHEN status <> 200 THEN 'status'
              WHEN html IS NULL OR regexp_replace(html, '\s+', '', 'g') = '' THEN 'no_body'
              WHEN NOT regexp_matches(lower(url), '^https?://') THEN 'bad_url'
         END AS reason
  FROM d
)
SELECT capture_id, url, status, reason IS NULL AS usable, reason FROM r
