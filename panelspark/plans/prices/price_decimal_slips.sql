-- uses: counted_quotes
SELECT quote_id, market_id, commodity, quoted_on, price, median(price) OVER series_year AS usual_price,
       price / pow(10, round(log10(price / usual_price))) AS suggested_price
FROM counted_quotes
WINDOW series_year AS (PARTITION BY market_id, commodity, year(quoted_on))
QUALIFY count(*) OVER series_year >= 5 AND (price >= 5 * usual_price OR usual_price >= 5 * price)
