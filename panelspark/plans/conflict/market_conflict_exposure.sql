-- uses: current_events
WITH measured AS (
    SELECT market_id, month_start, fatalities,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(event.latitude - market.latitude) / 2), 2)
               + cos(radians(event.latitude)) * cos(radians(market.latitude))
                 * pow(sin(radians(event.longitude - market.longitude) / 2), 2)))) AS km
    FROM markets market JOIN current_events event USING (country_code)
)
SELECT market_id, month_start, count(*) AS event_count, coalesce(sum(fatalities), 0)::BIGINT AS fatalities,
       min(km) AS nearest_km
FROM measured
WHERE km <= 25
GROUP BY market_id, month_start
