-- Text and HTML file names of each distinct listed URL.
WITH u AS (
  SELECT DISTINCT regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g') AS url
  FROM url_lists
)
SELECT url, regexp_replace(url, '[^a-zA-Z0-9_.\-]', '_', 'g') AS file_stem,
       regexp_replace(url, '[^a-zA-Z0-9_.\-]', '_', 'g') || '.txt' AS txt_name,
       regexp_replace(url, '[^a-zA-Z0-9_.\-]', '_', 'g') || '.html' AS html_name
FROM u WHERE url <> ''
