-- Story-pattern matches in the newest capture of each numbered-archive seed page, deny pattern applied.
WITH t AS (
  SELECT DISTINCT site, substr(template, 1, strpos(template, '%s') - 1) || n::VARCHAR || substr(template, strpos(template, '%s') + 2) AS url
  FROM (SELECT site, template, unnest(range(first_page, last_page + 1)) AS n FROM start_templates
        WHERE contains(template, '%s') AND first_page IS NOT NULL AND last_page IS NOT NULL AND first_page <= last_page)
),
latest AS (
  SELECT url, html FROM (
    SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM captures) WHERE status = 200 AND html IS NOT NULL
  ) WHERE rn = 1
),
m AS (
  SELECT t.site, t.url AS page_url, r.deny_regex, regexp_extract_all(l.html, r.story_regex) AS found
  FROM t JOIN latest l ON l.url = t.url JOIN site_rules r ON r.site = t.site
),
e AS (SELECT site, page_url, deny_regex, (generate_subscripts(found, 1) - 1)::INTEGER AS pos, unnest(found) AS url FROM m)
SELECT site, page_url, pos, url FROM e WHERE deny_regex IS NULL OR NOT regexp_matches(url, deny_regex)
