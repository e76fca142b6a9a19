-- File names shared by two or more distinct listed URLs.
WITH u AS (
  SELECT DISTINCT regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g') AS url
  FROM url_lists
),
s AS (SELECT url, regexp_replace(url, '[^a-zA-Z0-9_.\-]', '_', 'g') AS file_stem FROM u WHERE url <> '')
SELECT file_stem, count(*)::BIGINT AS n_urls, list_sort(list(url)) AS urls FROM s GROUP BY file_stem HAVING count(*) >= 2
