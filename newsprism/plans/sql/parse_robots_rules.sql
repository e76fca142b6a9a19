-- Allow and Disallow rules per origin and agent from each origin's newest robots capture.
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
rules AS (SELECT origin, grp, line_no, field = 'allow' AS allow, value AS path FROM g WHERE field <> 'user-agent' AND grp > 0)
SELECT r.origin, a.agent, r.line_no::INTEGER AS line_no, r.allow, r.path
FROM rules r JOIN agents a ON a.origin = r.origin AND a.grp = r.grp
