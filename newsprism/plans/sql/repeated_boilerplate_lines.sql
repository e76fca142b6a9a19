-- The 20 trimmed lines held by the most files (at least two).
WITH f AS (
  SELECT path, string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
  FROM corpus_files
  WHERE (starts_with(path, 'corpus/fake/') OR starts_with(path, 'corpus/real/')) AND contents <> ''
),
l AS (SELECT path, trim(unnest(lines), ' ' || chr(9)) AS line FROM f),
g AS (SELECT line, count(DISTINCT path) AS n_files, count(*) AS n_lines FROM l WHERE line <> '' GROUP BY line HAVING count(DISTINCT path) >= 2)
SELECT line, n_files::BIGINT AS n_files, n_lines::BIGINT AS n_lines, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (ORDER BY n_files DESC, line) AS rank FROM g) WHERE rank <= 20
