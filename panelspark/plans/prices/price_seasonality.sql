-- uses: counted_quotes, price_decimal_slips
WITH months AS (
    SELECT country_code, market_id, commodity, month_start, median(price) AS price
    FROM counted_quotes ANTI JOIN price_decimal_slips USING (quote_id) GROUP BY ALL
), trusted AS (
    SELECT *, price / lag(price) OVER in_order AS since, price / lead(price) OVER in_order AS until FROM months
    WINDOW in_order AS (PARTITION BY country_code, market_id, commodity ORDER BY month_start)
    QUALIFY (since >= 4 AND until >= 4 OR since <= 0.25 AND until <= 0.25) IS NOT TRUE
), calendar AS (
    SELECT country_code, commodity, month(later.month_start)::INTEGER AS month, count(*) AS changes,
           avg(ln(later.price / earlier.price)) AS change
    FROM trusted later JOIN trusted earlier USING (country_code, market_id, commodity)
    WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
), deflated AS (
    SELECT *, change - avg(change) OVER (PARTITION BY country_code, commodity) AS step FROM calendar
    QUALIFY count(*) OVER (PARTITION BY country_code, commodity) = 12
), chained AS (
    SELECT *, sum(step) OVER (PARTITION BY country_code, commodity ORDER BY month) AS level FROM deflated
)
SELECT country_code, commodity, month, changes,
       exp(level - avg(level) OVER (PARTITION BY country_code, commodity)) AS seasonal_factor,
       seasonal_factor >= 1.05 AS is_lean
FROM chained
