-- uses: counted_quotes
SELECT country_code, market_id, commodity, month_start, median(price) AS price FROM counted_quotes GROUP BY ALL
