-- The bulk file's lines, with the year in which their period ends and their value as a number.
WITH read AS (
    SELECT *, CASE WHEN contains(year_label, '-') THEN right(year_label, 4) ELSE year_label END AS year_text,
           CASE WHEN regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(trim(value_text) AS DOUBLE) END AS parsed
    FROM food_rows
)
SELECT line_no, area, item, year_label, value_text,
       CASE WHEN regexp_full_match(year_text, '[0-9]{4}') THEN TRY_CAST(year_text AS INTEGER) END AS year,
       CASE WHEN isfinite(parsed) THEN parsed END AS number
FROM read
