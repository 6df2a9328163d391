-- Every non-empty line of every uploaded file, split into cells. The header is line 0.
WITH split AS (
    SELECT file_id, entity, [l FOR l IN regexp_split_to_array(content, '\r?\n') IF l <> ''] AS lines
    FROM csv_files
),
numbered AS (
    SELECT file_id, entity, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM split
),
parsed AS (
    SELECT *,
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS written,
           [nullif(if(c[1] = '"', replace(c[2:-2], '""', '"'), c), '') FOR c IN written] AS cells,
           len([c FOR c IN written IF c[1] = '"' AND NOT contains(replace(c[2:], '""', ''), '"')])
               > 0 AS open_quote
    FROM numbered
)
SELECT file_id, entity, line_no::INTEGER AS line_no, cells,
       first(cells) OVER (PARTITION BY file_id ORDER BY line_no) AS header,
       open_quote OR len(cells) <> len(header) AS malformed
FROM parsed
