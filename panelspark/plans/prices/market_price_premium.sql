-- uses: country_market_months
SELECT *, median(price) OVER whole_country AS national_price, price / national_price AS premium,
       count(*) OVER whole_country AS market_count
FROM country_market_months
WINDOW whole_country AS (PARTITION BY country_code, commodity, month_start)
