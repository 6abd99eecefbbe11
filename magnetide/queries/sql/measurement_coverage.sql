WITH cells AS (
    SELECT *, count(x) OVER (PARTITION BY series_id, measure ORDER BY datetime) AS known_so_far
    FROM (SELECT * FROM {archive_hours} LEFT JOIN {archive_readings} USING (series_id, datetime))
    UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(* EXCLUDE (series_id, datetime))))
), stretches AS (
    SELECT series_id, measure, count(*) AS length, count(x) AS known
    FROM cells
    GROUP BY series_id, measure, known_so_far
)
SELECT series_id, measure, sum(length)::BIGINT AS total_hours, sum(known)::BIGINT AS known_hours,
    known_hours / total_hours AS known_share, max(length - known) AS longest_gap_hours
FROM stretches
GROUP BY series_id, measure
