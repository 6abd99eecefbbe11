-- Every catalog line with its tokens, and its time and speed if they can be read.
SELECT *,
    CASE WHEN regexp_full_match(tokens[1], '\d{4}/\d\d?/\d\d?') AND NOT starts_with(tokens[1], '0000')
            AND regexp_full_match(tokens[2], '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
        THEN try_strptime(tokens[1] || ' ' || tokens[2], '%Y/%m/%d %H:%M:%S') END AS datetime,
    CASE WHEN regexp_full_match(tokens[5], '\d+\.?\d*|\.\d+') AND isfinite(try_cast(tokens[5] AS DOUBLE))
        THEN try_cast(tokens[5] AS DOUBLE) END AS cme_speed
FROM (SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS tokens FROM cme_lines)
