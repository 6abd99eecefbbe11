SELECT *, year(datetime)::INT AS year
FROM {decoded_events}
WHERE event_type = 'FL' AND observatory = 'GOES' AND year(datetime) BETWEEN 2000 AND 2025
