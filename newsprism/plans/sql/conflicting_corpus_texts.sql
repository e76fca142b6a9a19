-- Non-blank line texts found under both labels.
WITH f AS (
  SELECT path, CASE WHEN starts_with(path, 'corpus/fake/') THEN 'fake' ELSE 'real' END AS label,
         string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
  FROM corpus_files
  WHERE (starts_with(path, 'corpus/fake/') OR starts_with(path, 'corpus/real/')) AND contents <> ''
),
l AS (SELECT path, label, unnest(lines) AS contents FROM f)
SELECT contents, count(*) FILTER (WHERE label = 'fake')::BIGINT AS n_fake,
       count(*) FILTER (WHERE label = 'real')::BIGINT AS n_real, count(DISTINCT path)::BIGINT AS n_files
FROM l WHERE trim(contents, ' ' || chr(9)) <> ''
GROUP BY contents
HAVING count(*) FILTER (WHERE label = 'fake') > 0 AND count(*) FILTER (WHERE label = 'real') > 0
