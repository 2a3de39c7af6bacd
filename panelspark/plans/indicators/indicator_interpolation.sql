-- uses: observations, indicator_forward_fill
SELECT past.country_code, past.indicator, past.year,
       CASE WHEN age_years = 0 THEN past.value
            ELSE past.value + (coming.value - past.value) * age_years / (coming.year - data_year) END AS value,
       data_year AS year_before, coming.year AS year_after, age_years = 0 AS is_observed
FROM indicator_forward_fill past ASOF JOIN observations coming
    ON past.country_code = coming.country_code AND past.indicator = coming.indicator AND past.year <= coming.year
