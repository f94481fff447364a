-- European load numbered in one chronological order.
SELECT row_number() OVER (ORDER BY timestamp NULLS LAST, country NULLS LAST, load_mw NULLS LAST) AS position, *
FROM (SELECT timestamp, country, if(isnan(load_mw), NULL, load_mw) AS load_mw FROM bronze_load)
