-- The readable lines of the old fact CSV files, typed.
SELECT archive_id, line_no, source_id, try_strptime(f[1], '%m/%d/%Y')::DATE AS report_date,
    wholes[2] AS month_no, wholes[3] AS day_no, wholes[4] AS weekday_no, wholes[5] AS hour_no,
    wholes[6] AS interval_no, nullif(f[7], '') AS time_label, wholes[8] AS demand_dayaf, wholes[9] AS demand_houraf,
    wholes[10] AS demand_actual, wholes[11] AS demand_net, numbers[12] AS wind_curtail_mw,
    numbers[13] AS solar_curtail_mw, wholes[14] AS solar_mw, wholes[15] AS wind_mw, wholes[16] AS geothermal_mw,
    wholes[17] AS biomass_mw, wholes[18] AS biogas_mw, wholes[19] AS sm_hydro_mw, wholes[20] AS battery_mw,
    wholes[21] AS renewable_mw, wholes[22] AS natgas_mw, wholes[23] AS lg_hydro_mw, wholes[24] AS imports_mw,
    wholes[25] AS nuclear_mw, wholes[26] AS coal_mw, wholes[27] AS other_mw, wholes[28] AS imports_co2,
    wholes[29] AS natgas_co2, wholes[30] AS biogas_co2, wholes[31] AS biomass_co2, wholes[32] AS geothermal_co2,
    wholes[33] AS coal_co2
FROM (
    SELECT *,
        list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1), lambda x:
            CASE WHEN x LIKE '"%'
                THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(x,
                    '^"(?:[^"]|"")*"?', '')
                ELSE x END) AS f,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, ' *-?\d+(\.\d+)? *')
            THEN trim(x)::DOUBLE END) AS numbers,
        list_transform(numbers, lambda x: CASE WHEN x = floor(x) THEN try_cast(x AS INT) END) AS wholes
    FROM (
        SELECT archive_id, source_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
        FROM (SELECT *, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '[^\r\n]+') AS lines
            FROM history_files)
    )
)
WHERE line_no > 0 AND len(f) = 33 AND regexp_full_match(f[1], '\d\d?/\d\d?/\d{4}') AND report_date IS NOT NULL
