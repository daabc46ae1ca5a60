-- uses: readings
SELECT operator_id, source_id, count(*) AS n_readings, count(rest) AS n_shared,
    CASE WHEN count(DISTINCT wind_mw) FILTER (rest IS NOT NULL) > 1 AND count(DISTINCT rest) > 1
        THEN corr(wind_mw, rest) END AS correlation
FROM (
    SELECT a.operator_id, a.source_id, a.slot_time, a.wind_mw, avg(b.wind_mw) AS rest
    FROM readings a
    LEFT JOIN readings b ON b.operator_id = a.operator_id AND b.slot_time = a.slot_time AND b.source_id != a.source_id
    WHERE a.wind_mw IS NOT NULL GROUP BY ALL
)
GROUP BY operator_id, source_id
