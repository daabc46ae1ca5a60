-- uses: readings
SELECT r.source_id, r.slot_time, r.demand_actual, median(n.demand_actual::DOUBLE) AS local_median,
    count(*)::INT AS n_neighbours
FROM (SELECT source_id, slot_time, demand_actual, unnest(generate_series(-30, 30, 5)) AS apart FROM readings) r
JOIN readings n ON n.source_id = r.source_id AND n.slot_time = r.slot_time + to_minutes(apart)
WHERE apart != 0 AND n.demand_actual IS NOT NULL
GROUP BY ALL HAVING n_neighbours >= 6 AND 5 * abs(r.demand_actual - local_median) > abs(local_median)
