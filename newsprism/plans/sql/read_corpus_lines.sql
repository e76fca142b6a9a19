-- One row per line of each corpus text file; blank lines kept, a final line end opens no line.
WITH f AS (
  SELECT path, string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
  FROM corpus_files
  WHERE regexp_matches(path, '^corpus/[^/]*/[^/]*/[^/]*\.txt$') AND contents <> ''
)
SELECT path, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS contents FROM f
