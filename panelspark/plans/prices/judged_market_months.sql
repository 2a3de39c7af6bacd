-- uses: market_months
SELECT *, price / median(price) OVER year_before AS ratio, price >= 1.25 * median(price) OVER year_before AS is_spike
FROM market_months
WINDOW year_before AS (
    PARTITION BY market_id, commodity ORDER BY month_start
    RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
QUALIFY count(*) OVER year_before >= 6
