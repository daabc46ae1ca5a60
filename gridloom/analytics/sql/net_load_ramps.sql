-- uses: readings
SELECT source_id, report_date, span_minutes, count(*)::INT AS n_ramps,
    max(ramp) AS max_ramp_mw, first(slot_time ORDER BY ramp DESC, slot_time) AS max_start,
    min(ramp) AS min_ramp_mw, first(slot_time ORDER BY ramp, slot_time) AS min_start
FROM (
    SELECT a.source_id, a.report_date, a.slot_time, span_minutes, b.demand_net::BIGINT - a.demand_net AS ramp
    FROM (SELECT *, unnest([5, 60, 180]) AS span_minutes FROM readings) a
    JOIN readings b ON b.source_id = a.source_id AND b.slot_time = a.slot_time + to_minutes(span_minutes)
)
WHERE ramp IS NOT NULL GROUP BY ALL
