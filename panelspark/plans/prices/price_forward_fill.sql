-- uses: market_months
WITH calendar AS (
    SELECT market_id, commodity,
           unnest(generate_series(
               min(month_start), (SELECT max(month_start) FROM market_months), INTERVAL 1 MONTH))::DATE AS month_start
    FROM market_months GROUP BY market_id, commodity
)
SELECT calendar.*, price, priced.month_start AS data_month,
       date_diff('month', priced.month_start, calendar.month_start)::INTEGER AS age_months
FROM calendar ASOF JOIN market_months priced ON calendar.market_id = priced.market_id
    AND calendar.commodity = priced.commodity AND calendar.month_start >= priced.month_start
