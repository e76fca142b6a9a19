-- One row per corpus text file with its number of lines.
SELECT path, contents,
       CASE WHEN contents = '' THEN 0
            ELSE len(string_split(regexp_replace(regexp_replace(contents, '\r\n|\r', chr(10), 'g'), '\n$', ''), chr(10)))
       END::INTEGER AS n_lines
FROM corpus_files
WHERE regexp_matches(path, '^corpus/[^/]*/[^/]*/[^/]*\.txt$')
