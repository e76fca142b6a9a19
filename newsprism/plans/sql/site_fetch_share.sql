-- How fetches and bytes spread over sites.
WITH d AS (SELECT DISTINCT capture_id, url, coalesce(octet_length(encode(html)), 0) AS n_bytes FROM captures),
s AS (
  SELECT regexp_replace(lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')),
           '^www\.', '') AS site, n_bytes
  FROM d
),
g AS (SELECT site, count(*) AS n_fetches, sum(n_bytes)::BIGINT AS n_bytes FROM s GROUP BY site)
SELECT site, n_fetches::BIGINT AS n_fetches, n_fetches / sum(n_fetches) OVER () AS fetch_share,
       n_bytes, n_bytes / sum(n_bytes) OVER () AS byte_share,
       row_number() OVER (ORDER BY n_fetches DESC, site)::INTEGER AS rank
FROM g
