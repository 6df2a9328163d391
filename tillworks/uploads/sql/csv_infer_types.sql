-- uses: upload_lines
WITH names AS (
    SELECT file_id, generate_subscripts(cells, 1) AS position, unnest(cells) AS column_name
    FROM upload_lines
    WHERE line_no = 0
),
cells AS (
    SELECT file_id, generate_subscripts(cells, 1) AS position, trim(unnest(cells), ' ') AS cell
    FROM upload_lines
    WHERE line_no > 0 AND NOT malformed
),
checked AS (
    SELECT *, regexp_full_match(cell, '[+-]?\d+') AS whole,
           regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
               AND try_cast(cell[:10] AS DATE) IS NOT NULL AS moment
    FROM cells
    WHERE cell IS NOT NULL
)
SELECT file_id, position::INTEGER AS position, column_name,
       CASE WHEN bool_and(whole AND try_cast(cell AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(
                cell,
                '[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)[[:space:]]*'))
            THEN 'double'
            WHEN bool_and(moment AND len(cell) = 10) THEN 'date'
            WHEN bool_and(moment) THEN 'timestamp'
            ELSE 'string'
       END AS data_type,
       count(cell) AS n_values
FROM names LEFT JOIN checked USING (file_id, position)
GROUP BY ALL
