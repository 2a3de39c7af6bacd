-- uses: master_view, counted_quotes, current_events
WITH yearly AS (
    SELECT country_code, market_id, commodity, year(quoted_on) AS year, median(price) AS price
    FROM counted_quotes GROUP BY ALL
), prices AS (
    SELECT later.country_code, later.year, count(*) AS matched, exp(avg(ln(later.price / earlier.price))) AS ratio
    FROM yearly later JOIN yearly earlier USING (country_code, market_id, commodity)
    WHERE later.year = earlier.year + 1 GROUP BY ALL
), unrest AS (
    SELECT country_code, year(event_date) AS year, count(*) AS events, sum(fatalities) AS toll
    FROM current_events GROUP BY ALL
)
SELECT country_code, year, poverty_ratio, food_insecurity_pct, coalesce(matched, 0) AS matched_series,
       ratio AS price_ratio, coalesce(unrest.events, 0) AS event_count, coalesce(toll, 0)::BIGINT AS fatalities
FROM master_view LEFT JOIN prices USING (country_code, year) LEFT JOIN unrest USING (country_code, year)
