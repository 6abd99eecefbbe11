WITH RECURSIVE flights AS (
    SELECT * FROM {cme_arrivals} WHERE arrival_estimate IS NOT NULL
), overtakings AS (
    SELECT slow.line_id AS a, fast.line_id AS b
    FROM flights AS slow JOIN flights AS fast
        ON fast.series_id = slow.series_id AND fast.arrival_estimate < slow.arrival_estimate
        AND fast.datetime > slow.datetime AND fast.datetime <= slow.datetime + INTERVAL 24 HOUR
), links AS (
    SELECT a, b FROM overtakings UNION ALL SELECT b, a FROM overtakings
), reachable(origin, member) AS (
    SELECT line_id, line_id FROM flights
    UNION
    SELECT origin, b FROM reachable JOIN links ON a = member
)
SELECT origin AS line_id, series_id, min(member) AS group_line_id, count(*) AS group_size,
    min(arrival_estimate) AS group_first_arrival
FROM reachable JOIN flights ON flights.line_id = member
GROUP BY origin, series_id
