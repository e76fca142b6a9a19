-- Seed requests with whether the origin's newest robots file allows them for agent '*'.
WITH c AS (SELECT DISTINCT * FROM captures),
f AS (
  SELECT lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) || '://'
           || lower(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', '')) AS origin,
         html, fetched_at, capture_id
  FROM c
  WHERE status = 200 AND html IS NOT NULL AND regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+/robots\.txt$')
),
latest AS (
  SELECT origin, html FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY fetched_at DESC, capture_id DESC) AS rn FROM f
  ) WHERE rn = 1
),
split AS (
  SELECT origin, string_split(regexp_replace(regexp_replace(html, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)) AS ls
  FROM latest WHERE html <> ''
),
l AS (SELECT origin, generate_subscripts(ls, 1) AS line_no, unnest(ls) AS raw FROM split),
t AS (
  SELECT origin, line_no,
         trim(regexp_replace(raw, '#.*', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text
  FROM l
),
p AS (
  SELECT origin, line_no,
         lower(trim(split_part(text, ':', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS field,
         trim(substr(text, strpos(text, ':') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value
  FROM t WHERE strpos(text, ':') > 0
),
k AS (
  SELECT *, lag(field) OVER (PARTITION BY origin ORDER BY line_no) AS prev_field
  FROM p WHERE field IN ('user-agent', 'allow', 'disallow')
),
g AS (
  SELECT *, sum(CASE WHEN field = 'user-agent' AND coalesce(prev_field, '') <> 'user-agent' THEN 1 ELSE 0 END)
              OVER (PARTITION BY origin ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM k
),
agents AS (SELECT origin, grp, lower(value) AS agent FROM g WHERE field = 'user-agent'),
rules AS (SELECT origin, grp, line_no, field = 'allow' AS allow, value AS path FROM g WHERE field <> 'user-agent' AND grp > 0),
parsed AS (
  SELECT r.origin, a.agent, r.line_no::INTEGER AS line_no, r.allow, r.path
FROM rules r JOIN agents a ON a.origin = r.origin AND a.grp = r.grp
),
seeds AS (
  SELECT DISTINCT site, url FROM (
    SELECT site, substr(template, 1, strpos(template, '%s') - 1) || n::VARCHAR || substr(template, strpos(template, '%s') + 2) AS url
    FROM (SELECT site, template, unnest(range(first_page, last_page + 1)) AS n FROM start_templates
          WHERE contains(template, '%s') AND first_page IS NOT NULL AND last_page IS NOT NULL AND first_page <= last_page)
    UNION ALL
    SELECT site, substr(template, 1, strpos(template, '%s') - 1) || category || substr(template, strpos(template, '%s') + 2) AS url
    FROM (SELECT site, template, unnest(categories) AS category FROM start_templates
          WHERE first_page IS NULL AND last_page IS NULL AND contains(template, '%s') AND categories IS NOT NULL)
    WHERE category IS NOT NULL
    UNION ALL
    SELECT site, template AS url FROM start_templates
    WHERE first_page IS NULL AND last_page IS NULL AND NOT contains(template, '%s')
  )
),
req AS (
  SELECT site, url,
         lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) || '://'
           || lower(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', '')) AS origin,
         coalesce(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), ''), '/')
           || regexp_extract(url, '^[^?#]*(\?[^#]*)', 1) AS target
  FROM seeds
),
pat AS (
  SELECT origin, allow, length(path) AS len,
         '^' || replace(regexp_replace(CASE WHEN ends_with(path, '$') THEN substr(path, 1, length(path) - 1) ELSE path END,
                                       '([.+?^$' || '{}()|\[\]\\*])', '\\\1', 'g'), '\*', '.*')
             || CASE WHEN ends_with(path, '$') THEN '$' ELSE '' END AS pattern
  FROM parsed WHERE agent = '*' AND path <> ''
),
hits AS (
  SELECT req.site, req.url, pat.allow, pat.len
  FROM req JOIN pat ON pat.origin = req.origin
  WHERE regexp_matches(req.target, pat.pattern)
),
best AS (
  SELECT site, url, allow FROM (
    SELECT *, row_number() OVER (PARTITION BY site, url ORDER BY len DESC, allow DESC) AS rn FROM hits
  ) WHERE rn = 1
)
SELECT req.site, req.url, coalesce(best.allow, true) AS allowed
FROM req LEFT JOIN best ON best.site = req.site AND best.url = req.url
