SELECT series_id, date_trunc('hour', flares.datetime) + to_hours(age) AS datetime,
    coalesce(sum(flare_energy) FILTER (age < 6), 0) AS flare_energy_sum_6h,
    sum(flare_energy) AS flare_energy_sum_12h, count(flare_class) AS flare_count_12h
FROM (SELECT DISTINCT ON (event_id) * FROM {selected_flares}) AS flares, range(12) AS ages(age)
GROUP BY ALL
