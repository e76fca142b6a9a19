-- Lines, files, blank lines and characters per label.
WITH f AS (
  SELECT path, CASE WHEN starts_with(path, 'corpus/fake/') THEN 'fake' ELSE 'real' END AS label,
         string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
  FROM corpus_files
  WHERE (starts_with(path, 'corpus/fake/') OR starts_with(path, 'corpus/real/')) AND contents <> ''
),
l AS (SELECT path, label, unnest(lines) AS line FROM f),
g AS (
  SELECT label, count(*) AS n_lines,
         count(*) FILTER (WHERE trim(line, ' ' || chr(9)) = '') AS n_blank_lines,
         sum(length(line)) AS n_chars
  FROM l GROUP BY label
),
n AS (
  SELECT CASE WHEN starts_with(path, 'corpus/fake/') THEN 'fake' ELSE 'real' END AS label, count(DISTINCT path) AS n_files
  FROM corpus_files WHERE starts_with(path, 'corpus/fake/') OR starts_with(path, 'corpus/real/') GROUP BY 1
)
SELECT label, n_files::BIGINT AS n_files, n_lines::BIGINT AS n_lines, n_blank_lines::BIGINT AS n_blank_lines,
       n_chars::BIGINT AS n_chars, n_lines / sum(n_lines) OVER () AS line_share
FROM g JOIN n USING (label)
