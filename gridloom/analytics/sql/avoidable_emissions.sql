-- uses: readings
SELECT operator_id, report_date, sum(c) / 12 AS curtailed_mwh, sum(least(c, g)) / 12 AS displaceable_mwh,
    sum(e) / 12 AS gas_tonnes, sum(least(c, g) * e / g) / 12 AS avoidable_tonnes
FROM (
    SELECT operator_id, report_date, slot_time, sum(greatest(wind_curtail_mw, 0) + greatest(solar_curtail_mw, 0)) AS c,
        sum(natgas_mw)::DOUBLE AS g, sum(natgas_co2)::DOUBLE AS e
    FROM readings WHERE NOT pending AND natgas_mw > 0 AND natgas_co2 IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
