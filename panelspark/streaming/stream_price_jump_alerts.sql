-- uses: counted_quotes
SELECT quote_id, market_id, commodity, reported_at, price, lag(quote_id) OVER reports AS previous_quote_id,
       lag(price) OVER reports AS previous_price, price / previous_price AS ratio
FROM counted_quotes
WINDOW reports AS (PARTITION BY market_id, commodity ORDER BY reported_at, quote_id)
QUALIFY price >= 1.5 * previous_price
