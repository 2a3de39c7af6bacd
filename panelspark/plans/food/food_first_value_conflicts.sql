-- uses: food_lines
SELECT area, item, year, count(*) AS line_count, count(DISTINCT value_text) AS distinct_texts,
       first(value_text ORDER BY line_no) AS first_text,
       first(number ORDER BY line_no) FILTER (number IS NOT NULL) AS first_number,
       first(number ORDER BY line_no) IS NULL AND count(number) > 0 AS is_masked
FROM food_lines
WHERE area IS NOT NULL AND item IS NOT NULL AND value_text IS NOT NULL AND year IS NOT NULL
GROUP BY area, item, year
HAVING count(DISTINCT value_text) > 1
