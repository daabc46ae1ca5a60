-- Since 2007, the clocks change at 02:00 on the second Sunday of March and the first of November.
SELECT year_no,
    make_date(year_no, 3, 14) - dayofweek(make_date(year_no, 3, 14))::INT + INTERVAL 2 HOUR AS spring,
    make_date(year_no, 11, 7) - dayofweek(make_date(year_no, 11, 7))::INT + INTERVAL 2 HOUR AS autumn
FROM range(2007, 2100) AS years(year_no)
