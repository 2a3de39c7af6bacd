-- uses: counted_quotes
SELECT market_id, commodity, month_start,
       coalesce(min(markets.country_code), min(counted_quotes.country_code)) AS country_code,
       count(markets.country_code) > 0 AS is_registered,
       count(*) AS quotes, median(price) AS median_price, min(price) AS min_price, max(price) AS max_price
FROM counted_quotes LEFT JOIN markets USING (market_id)
GROUP BY market_id, commodity, month_start
