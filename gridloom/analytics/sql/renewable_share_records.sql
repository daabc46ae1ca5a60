-- uses: readings
WITH daily AS (
    SELECT source_id, report_date, max(renewable_mw / demand_actual) AS best_share,
        first(slot_time ORDER BY renewable_mw / demand_actual DESC, slot_time) AS best_time
    FROM readings WHERE demand_actual > 0 AND renewable_mw IS NOT NULL GROUP BY ALL
)
SELECT *, lag(best_share) OVER by_date AS previous_share, lag(report_date) OVER by_date AS previous_date
FROM daily d
WHERE NOT EXISTS (FROM daily e WHERE e.source_id = d.source_id AND e.report_date < d.report_date
    AND e.best_share >= d.best_share)
WINDOW by_date AS (PARTITION BY source_id ORDER BY report_date)
