-- Calendar, cyclical and region features of every clean demand reading.
-- uses: silver_demand
SELECT
    timestamp, region, hour_of_day, day_of_week, month_of_year,
    (day_of_week IN (1, 7))::INT AS is_weekend,
    (hour_of_day BETWEEN 7 AND 10 OR hour_of_day BETWEEN 17 AND 21)::INT AS is_peak_hour,
    round(sin(hour_of_day * 2 * pi() / 24), 4) + 0.0 AS hour_sin,
    round(cos(hour_of_day * 2 * pi() / 24), 4) + 0.0 AS hour_cos,
    round(sin(month_of_year * 2 * pi() / 12), 4) + 0.0 AS month_sin,
    round(cos(month_of_year * 2 * pi() / 12), 4) + 0.0 AS month_cos,
    (region = 'CAL')::INT AS region_CAL,
    (region = 'TEX')::INT AS region_TEX,
    (region = 'NY')::INT AS region_NY,
    (region = 'NE')::INT AS region_NE,
    (region = 'MIDW')::INT AS region_MIDW,
    (region = 'NW')::INT AS region_NW
FROM silver_demand
