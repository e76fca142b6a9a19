-- Labels numbered by descending line count, ties by label.
WITH f AS (
  SELECT CASE WHEN starts_with(path, 'corpus/fake/') THEN 'fake' ELSE 'real' END AS label,
         len(string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10))) AS n
  FROM corpus_files
  WHERE (starts_with(path, 'corpus/fake/') OR starts_with(path, 'corpus/real/')) AND contents <> ''
),
g AS (SELECT label, sum(n) AS n_lines FROM f GROUP BY label)
SELECT label, (row_number() OVER (ORDER BY n_lines DESC, label) - 1)::DOUBLE AS label_index, n_lines::BIGINT AS n_lines FROM g
