-- uses: readings
SELECT operator_id, hour_no, count(*) AS n_pairs, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r_squared
FROM (
    SELECT b.operator_id, b.hour_no, b.demand_net::BIGINT - a.demand_net AS x, b.emissions - a.emissions AS y
    FROM readings a JOIN readings b ON b.source_id = a.source_id AND b.slot_time = a.slot_time + INTERVAL 1 HOUR
)
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY operator_id, hour_no
