WITH ranges(preference, type_name, low, high) AS (
    VALUES (1, 'uint8', 0, 255), (2, 'int8', -128, 127), (3, 'uint16', 0, 65535), (4, 'int16', -32768, 32767),
        (5, 'int32', -2147483648, 2147483647)
),
cells AS (
    SELECT *,
        CASE WHEN measure = 'battery_mw' THEN 'int8' WHEN measure LIKE 'imports%' THEN 'int16'
            WHEN measure IN ('coal_mw', 'other_mw', 'biomass_co2', 'geothermal_co2', 'coal_co2') THEN 'uint8'
            ELSE 'uint16' END AS declared_type
    FROM (SELECT source_id, COLUMNS(lambda c: regexp_matches(c, '^demand_|_mw$|_co2$') AND c NOT LIKE '%curtail%')
        FROM grid_history)
    UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (source_id))))
)
SELECT *, (SELECT arg_min(type_name, preference) FROM ranges WHERE low <= min_value
    AND high >= max_value) AS narrowest_type
FROM (
    SELECT source_id, measure, declared_type, count(*) - count(v) AS n_null, count(*) FILTER (v < low) AS n_below,
        count(*) FILTER (v > high) AS n_above, min(v) AS min_value, max(v) AS max_value
    FROM cells JOIN ranges ON type_name = declared_type GROUP BY ALL
)
