-- The non-empty records of every file as lists of values, numbered from 1 for the header.
-- A token is one field with the comma or line end after it.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
            '"(?:[^"]|"")*(?:$|"(?:[^",\n][^,\n]*)?[,\n])|(?:[^",\n][^,\n]*)?[,\n]') AS found
        FROM flare_files
    )
), fields AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        regexp_full_match(token, '"(?:[^"]|"")*') AS unclosed,
        count(*) FILTER (ends_with(token, chr(10)))
            OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record,
        regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'after']) AS quoted,
        CASE WHEN starts_with(raw, '"') THEN replace(quoted['inside'], '""', '"') || quoted['after']
            ELSE raw END AS content
    FROM tokens
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record) AS number,
    list(nullif(content, '') ORDER BY place) AS contents, bool_or(unclosed) AS unclosed
FROM fields
GROUP BY file_id, record
HAVING count(*) > 1 OR max(raw) != ''
