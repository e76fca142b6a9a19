-- Fetch outcomes per site of the rules; sites without fetches get zeros.
WITH d AS (SELECT DISTINCT capture_id, url, status, fetched_at, html IS NOT NULL AS has_html FROM captures),
s AS (
  SELECT *, regexp_replace(lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')),
           '^www\.', '') AS site
  FROM d
),
g AS (
  SELECT site, count(*) AS n_fetches,
         count(*) FILTER (WHERE status = 200 AND has_html) AS n_ok,
         count(*) FILTER (WHERE status = 301) AS n_redirect,
         count(*) FILTER (WHERE status = 404) AS n_not_found,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_error,
         count(*) FILTER (WHERE status IS NULL) AS n_no_response,
         count(DISTINCT url) AS n_urls,
         min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM s GROUP BY site
)
SELECT r.site,
       coalesce(n_fetches, 0)::BIGINT AS n_fetches, coalesce(n_ok, 0)::BIGINT AS n_ok,
       coalesce(n_redirect, 0)::BIGINT AS n_redirect, coalesce(n_not_found, 0)::BIGINT AS n_not_found,
       coalesce(n_server_error, 0)::BIGINT AS n_server_error, coalesce(n_no_response, 0)::BIGINT AS n_no_response,
       coalesce(n_urls, 0)::BIGINT AS n_urls,
       first_fetch::TIMESTAMP AS first_fetch, last_fetch::TIMESTAMP AS last_fetch
FROM (SELECT DISTINCT site FROM site_rules) r LEFT JOIN g USING (site)
