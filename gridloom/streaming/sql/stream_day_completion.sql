-- uses: file_layout
SELECT source_id, report_date, min(landed) AS first_landed,
    CASE WHEN count(first_usable) = 5 THEN max(first_usable) END AS completed_at,
    concat_ws(',',
        CASE WHEN count(first_usable) FILTER (kind = 'demand') = 0 THEN 'demand' END,
        CASE WHEN count(first_usable) FILTER (kind = 'emissions') = 0 THEN 'emissions' END,
        CASE WHEN count(first_usable) FILTER (kind = 'net_demand') = 0 THEN 'net_demand' END,
        CASE WHEN count(first_usable) FILTER (kind = 'renewables') = 0 THEN 'renewables' END,
        CASE WHEN count(first_usable) FILTER (kind = 'supply') = 0 THEN 'supply' END) AS missing_kinds,
    coalesce(completed_at > report_date + INTERVAL 36 HOUR, report_date < DATE '2024-03-14') AS overdue
FROM (SELECT source_id, report_date, kind, min(landed_at) AS landed, min(landed_at) FILTER (usable) AS first_usable
    FROM file_layout GROUP BY ALL)
GROUP BY source_id, report_date
