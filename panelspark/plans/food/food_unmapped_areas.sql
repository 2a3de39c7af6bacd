WITH unmapped AS (
    SELECT area, lower(trim(area, ' ')) AS written, count(*) AS line_count FROM food_rows
    WHERE area IS NOT NULL AND area NOT IN (SELECT area_name FROM countries)
    GROUP BY area
), known AS (
    SELECT country_code, lower(trim(area_name, ' ')) AS meant FROM countries
), near AS (
    -- DuckDB's own edit distance counts bytes, so the three kinds of edit are spelled out on characters.
    SELECT area, country_code, (written != meant)::INTEGER AS distance
    FROM unmapped JOIN known ON abs(length(written) - length(meant)) <= 1
    WHERE list_bool_or(list_transform(range(length(written) + 1), lambda same:
        left(written, same) = left(meant, same) AND (
            substr(written, same + 2) IN (substr(meant, same + 1), substr(meant, same + 2))
            OR substr(written, same + 1) = substr(meant, same + 2))))
    QUALIFY distance = min(distance) OVER (PARTITION BY area)
)
SELECT area, line_count, min(country_code) AS suggested_code, min(distance) AS distance,
       count(country_code) AS candidates
FROM unmapped LEFT JOIN near USING (area)
GROUP BY area, line_count
