-- Lines of the fake and real corpora, labeled by folder.
WITH f AS (
  SELECT path, CASE WHEN starts_with(path, 'corpus/fake/') THEN 'fake' ELSE 'real' END AS label,
         string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
  FROM corpus_files
  WHERE (starts_with(path, 'corpus/fake/') OR starts_with(path, 'corpus/real/')) AND contents <> ''
)
SELECT path, generate_subscripts(lines, 1)::INTEGER AS line_no, label, unnest(lines) AS contents FROM f
