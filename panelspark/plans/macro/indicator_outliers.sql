-- uses: observations
WITH centred AS (
    SELECT *, median(value) OVER history AS series_median, count(*) OVER history AS known
    FROM observations WINDOW history AS (PARTITION BY country_code, indicator)
), spread AS (
    SELECT *, median(abs(value - series_median)) OVER (PARTITION BY country_code, indicator) AS series_mad
    FROM centred
)
SELECT country_code, indicator, year, value, series_median, series_mad,
       CASE WHEN value NOT BETWEEN min_valid AND max_valid THEN 'range'
            WHEN known >= 8 AND series_mad > 0 AND abs(value - series_median) > 7.413 * series_mad THEN 'jump'
       END AS reason
FROM spread
WHERE reason IS NOT NULL
