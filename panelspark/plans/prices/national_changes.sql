-- uses: country_market_months
SELECT country_code, later.month_start, count(*) AS matched_series, avg(ln(later.price / earlier.price)) AS change
FROM country_market_months later JOIN country_market_months earlier USING (country_code, market_id, commodity)
WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
GROUP BY ALL
