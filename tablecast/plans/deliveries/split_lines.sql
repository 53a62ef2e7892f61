-- Every non-empty line with its unquoted fields, which are null if its quoting is broken.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]+("[^",]*"[^",]*)*|),)+')
       THEN [
           nullif(CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
           FOR raw IN regexp_extract_all(
               line_text || ',', '("([^"]|"")*"|[^",]+("[^",]*"[^",]*)*|),', 1
           )
       ] END AS fields
FROM csv_lines
WHERE line_text <> ''
