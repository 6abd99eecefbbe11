WITH fetched AS (
    SELECT DISTINCT series_id, year::INT AS year
    FROM flare_files JOIN range(2000, 2026) AS years(year) ON file_name = 'flares_' || year || '.csv'
)
SELECT series_id, year, 'skipped' AS action, 0::BIGINT AS events_written FROM fetched
UNION ALL
SELECT series_id, year, 'written', count(*)
FROM {selected_flares} ANTI JOIN fetched USING (series_id, year)
GROUP BY series_id, year
