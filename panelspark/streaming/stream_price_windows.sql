-- uses: counted_quotes
WITH weekly AS (
    SELECT country_code, commodity, date_trunc('week', quoted_on)::DATE AS week_start,
           CASE WHEN make_timestamp(epoch_us(reported_at))::DATE - quoted_on <= 30 THEN price END AS timely_price
    FROM counted_quotes
)
SELECT country_code, commodity, week_start, count(timely_price) AS quotes,
       count(*) - count(timely_price) AS late_quotes,
       avg(timely_price) AS mean_price, min(timely_price) AS min_price, max(timely_price) AS max_price
FROM weekly
GROUP BY country_code, commodity, week_start
