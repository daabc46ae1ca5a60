-- uses: readings
SELECT operator_id, hour_no, forecast, count(*) AS n_readings, avg(miss) AS bias_mw, avg(abs(miss)) AS mae_mw,
    sqrt(avg(miss * miss)) AS rmse_mw, avg(abs(miss) / demand_actual) AS mape
FROM (
    SELECT *, unnest(['day_ahead', 'hour_ahead']) AS forecast,
        unnest([demand_dayaf, demand_houraf])::DOUBLE - demand_actual AS miss
    FROM readings WHERE demand_actual > 0
)
WHERE miss IS NOT NULL GROUP BY ALL
