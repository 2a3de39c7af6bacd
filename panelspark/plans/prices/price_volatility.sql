-- uses: market_months
WITH changed AS (
    SELECT *, ln(price / month_before) AS change FROM market_months
    LEFT JOIN (
        SELECT market_id, commodity, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, price AS month_before
        FROM market_months) USING (market_id, commodity, month_start)
)
SELECT market_id, commodity, month_start, price, (count(change) OVER past_year)::INTEGER AS changes,
       CASE WHEN changes >= 6 THEN stddev_samp(change) OVER past_year END AS volatility
FROM changed
WINDOW past_year AS (PARTITION BY market_id, commodity ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
