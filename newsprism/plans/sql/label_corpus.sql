-- Each corpus glob read on its own and tagged with its constant label.
WITH f AS (
  SELECT path, CASE WHEN regexp_matches(path, '^corpus/fake/[^/]*/[^/]*\.txt$') THEN 'fake' ELSE 'real' END AS label,
         string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
  FROM corpus_files
  WHERE regexp_matches(path, '^corpus/(fake|real)/[^/]*/[^/]*\.txt$') AND contents <> ''
)
SELECT path, generate_subscripts(lines, 1)::INTEGER AS line_no, label FROM f
