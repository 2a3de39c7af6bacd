-- uses: counted_quotes, national_changes
WITH calendar AS (
    SELECT country_code,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counted_quotes GROUP BY country_code
)
SELECT country_code, month_start, coalesce(matched_series, 0) AS matched_series, exp(change) AS link,
       100 * product(coalesce(exp(change), 1)) OVER (PARTITION BY country_code ORDER BY month_start) AS price_index
FROM calendar LEFT JOIN national_changes USING (country_code, month_start)
