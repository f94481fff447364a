-- The fill value of each weather variable.
-- uses: weather_medians
SELECT * FROM weather_medians UNPIVOT (fill_value FOR variable IN (*))
