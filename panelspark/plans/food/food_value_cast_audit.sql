-- uses: food_lines
WITH kinds AS (
    SELECT item, number,
           CASE WHEN value_text IS NULL OR regexp_full_match(value_text, ' *') THEN 'missing'
                WHEN number IS NOT NULL THEN 'number'
                WHEN regexp_full_match(value_text, '[<>] *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(TRY_CAST(trim(substr(value_text, 2)) AS DOUBLE)) THEN 'censored'
                ELSE 'other' END AS kind
    FROM food_lines
)
SELECT item, count(*) AS line_count,
       count(*) FILTER (kind = 'missing') AS missing_lines, count(*) FILTER (kind = 'number') AS number_lines,
       count(*) FILTER (kind = 'censored') AS censored_lines, count(*) FILTER (kind = 'other') AS other_lines,
       min(number) AS min_value, max(number) AS max_value
FROM kinds
GROUP BY item
