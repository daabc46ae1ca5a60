-- uses: readings
WITH shares AS (
    SELECT source_id, report_date, slot_time, (solar_mw::BIGINT + wind_mw) / demand_actual AS part
    FROM readings WHERE demand_actual > 0 AND solar_mw IS NOT NULL AND wind_mw IS NOT NULL
),
stretches AS (
    SELECT *, min(slot_time) FILTER (part < 0.4)
        OVER (PARTITION BY source_id, report_date ORDER BY slot_time DESC) AS closed_at
    FROM shares QUALIFY part >= 0.4
),
alerted AS (
    SELECT *, min(slot_time) FILTER (part >= 0.5) OVER (PARTITION BY source_id, report_date, closed_at) AS opened_at
    FROM stretches QUALIFY slot_time >= opened_at
)
SELECT source_id, opened_at, closed_at, count(*)::INT AS n_slots, max(part) AS peak_share FROM alerted GROUP BY ALL
