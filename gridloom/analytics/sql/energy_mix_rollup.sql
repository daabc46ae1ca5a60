-- uses: readings
WITH supplied AS (
    SELECT coalesce(market_area, 'unknown') AS area, operator_id, month_start, fuel, coalesce(sum(mw), 0) AS total
    FROM readings UNPIVOT INCLUDE NULLS (
        mw FOR fuel IN (renewable_mw, natgas_mw, lg_hydro_mw, imports_mw, battery_mw, nuclear_mw, coal_mw, other_mw))
    LEFT JOIN grid_operators USING (operator_id) GROUP BY ALL
),
levels AS (
    SELECT 'operator' AS group_level, * FROM supplied
    UNION ALL SELECT 'area', area, NULL, month_start, fuel, sum(total) FROM supplied GROUP BY area, month_start, fuel
    UNION ALL SELECT 'all', NULL, NULL, month_start, fuel, sum(total) FROM supplied GROUP BY month_start, fuel
)
SELECT group_level, area AS market_area, operator_id, month_start, fuel, total / 12 AS energy_mwh,
    CASE WHEN sum(total) OVER fuels > 0 THEN total / sum(total) OVER fuels END AS mix_share
FROM levels WINDOW fuels AS (PARTITION BY group_level, area, operator_id, month_start)
