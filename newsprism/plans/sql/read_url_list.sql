-- Stripped, non-blank lines of the URL list files.
WITH u AS (
  SELECT list_name, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g') AS url
  FROM url_lists
)
SELECT list_name, line_no, url FROM u WHERE url <> ''
