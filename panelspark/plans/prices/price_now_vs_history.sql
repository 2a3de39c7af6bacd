-- uses: market_months
WITH latest AS (
    SELECT * FROM market_months QUALIFY month_start = max(month_start) OVER (PARTITION BY market_id, commodity)
), compared AS (
    SELECT latest.*, past.price AS earlier, date_diff('month', past.month_start, latest.month_start) AS age
    FROM latest LEFT JOIN market_months past ON past.market_id = latest.market_id
        AND past.commodity = latest.commodity AND past.month_start < latest.month_start
)
SELECT market_id, commodity, month_start, price,
       price / avg(earlier) FILTER (age = 12) AS vs_year_ago, price / avg(earlier) FILTER (age <= 12) AS vs_past_year,
       price / avg(earlier) FILTER (age % 12 = 0) AS vs_season, coalesce(price > max(earlier), false) AS is_record_high
FROM compared
GROUP BY market_id, commodity, month_start, price
