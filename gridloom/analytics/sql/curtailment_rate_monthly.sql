-- uses: backfilled_rows, readings
SELECT source_id, month_start, fuel, count(lost + made) AS n_known, count(*) - count(lost + made) AS n_unknown,
    sum(greatest(lost, 0)) FILTER (lost + made IS NOT NULL) / 12 AS curtailed_mwh,
    sum(greatest(made, 0)) FILTER (lost + made IS NOT NULL) / 12 AS produced_mwh,
    curtailed_mwh / nullif(curtailed_mwh + produced_mwh, 0) AS curtailment_rate
FROM (
    SELECT source_id, month_start, unnest(['wind', 'solar']) AS fuel,
        unnest([wind_curtail_mw, solar_curtail_mw]) AS lost, unnest([wind_mw, solar_mw]) AS made
    FROM backfilled_rows SEMI JOIN readings USING (row_id)
)
GROUP BY source_id, month_start, fuel
