-- uses: counted_quotes, current_events
WITH prices AS (
    SELECT country_code, commodity, month_start, count(*) AS quotes, avg(price) AS mean_price
    FROM counted_quotes GROUP BY ALL
)
SELECT prices.*, count(*) AS event_count, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM prices JOIN current_events event USING (country_code)
WHERE date_diff('month', event.month_start, prices.month_start) IN (0, 1)
GROUP BY ALL
