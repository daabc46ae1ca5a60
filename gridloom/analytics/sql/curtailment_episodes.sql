-- uses: readings
SELECT source_id, min(slot_time) AS episode_start, max(slot_time) AS episode_end, count(*) AS n_slots,
    sum(mw) / 12 AS curtailed_mwh, max(mw) AS peak_mw,
    count(*) FILTER (battery_mw < 0) AS n_charging, count(*) FILTER (imports_mw < 0) AS n_exporting
FROM (
    SELECT *, wind_curtail_mw + solar_curtail_mw AS mw,
        slot_time - to_minutes(5 * row_number() OVER (PARTITION BY source_id ORDER BY slot_time)) AS run
    FROM readings WHERE mw > 0
)
GROUP BY source_id, run
