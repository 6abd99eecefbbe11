-- Every archive line with its fields, and its time if it has a real one.
WITH split AS (
    SELECT *, regexp_extract_all(split_part(line, '#', 1), '[^[:space:]]+') AS fields FROM wind_lines
), numbered AS (
    SELECT *, list_transform(fields[1:3], lambda f: try_cast(regexp_extract(f, '^\d+$') AS INT)) AS n FROM split
), dated AS (
    SELECT *,
        CASE WHEN n[1] BETWEEN 1 AND 9999 AND n[2] BETWEEN 1 AND 366 AND n[3] BETWEEN 0 AND 23
            THEN make_timestamp(n[1], 1, 1, n[3], 0, 0) + to_days(n[2] - 1) END AS moment
    FROM numbered
)
SELECT line_id, series_id, line, fields, CASE WHEN year(moment) = n[1] THEN moment END AS datetime
FROM dated
