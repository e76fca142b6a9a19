-- Every story-pattern match in the raw body of each site's successful pages.
WITH p AS (
  SELECT DISTINCT capture_id, url, html FROM captures WHERE status = 200 AND html IS NOT NULL
),
s AS (
  SELECT p.capture_id, regexp_extract_all(p.html, r.story_regex) AS m
  FROM p JOIN site_rules r
    ON r.site = regexp_replace(lower(regexp_replace(regexp_replace(
         regexp_extract(p.url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')), '^www\.', '')
)
SELECT capture_id, (generate_subscripts(m, 1) - 1)::INTEGER AS pos, unnest(m) AS url FROM s
