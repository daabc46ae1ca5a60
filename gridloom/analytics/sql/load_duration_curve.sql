-- uses: readings
WITH ranked AS (
    SELECT source_id, measure, mw, count(*) OVER (PARTITION BY source_id, measure) AS n, row_number()
        OVER falling AS place,
        sum(mw) OVER falling AS total
    FROM readings UNPIVOT (mw FOR measure IN (demand_actual, demand_net))
    WINDOW falling AS (PARTITION BY source_id, measure ORDER BY mw DESC, row_id)
)
SELECT source_id, measure, time_percent::INT AS time_percent, mw AS level_mw, (total - place * mw) / 12 AS excess_mwh
FROM (
    SELECT *, (time_percent * n + 99) // 100 AS place
    FROM (SELECT source_id, measure, n, unnest(generate_series(1, 100)) AS time_percent FROM ranked WHERE place = 1)
)
JOIN ranked USING (source_id, measure, place)
