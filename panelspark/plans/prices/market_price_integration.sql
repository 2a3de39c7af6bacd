-- uses: counted_quotes
WITH months AS (
    SELECT market_id, commodity, month_start, (quantile_disc(price, 0.5) - quantile_disc(-price, 0.5)) / 2 AS price
    FROM counted_quotes GROUP BY ALL
), changed AS (
    SELECT market_id, commodity, country_code, latitude, longitude, later.month_start,
           later.price / earlier.price AS change
    FROM months later JOIN months earlier USING (market_id, commodity) JOIN markets USING (market_id)
    WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH AND latitude IS NOT NULL AND longitude IS NOT NULL
), ranked AS (
    SELECT own.market_id, commodity, other.market_id AS other_id,
           rank() OVER (pair ORDER BY own.change) + count(*) OVER (pair ORDER BY own.change) AS own_rank,
           rank() OVER (pair ORDER BY other.change) + count(*) OVER (pair ORDER BY other.change) AS other_rank
    FROM changed own JOIN changed other USING (country_code, commodity, month_start)
    WHERE own.market_id != other.market_id AND 50 >= 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(own.latitude - other.latitude) / 2), 2)
        + cos(radians(own.latitude)) * cos(radians(other.latitude))
          * pow(sin(radians(own.longitude - other.longitude) / 2), 2))))
    WINDOW pair AS (PARTITION BY own.market_id, other.market_id, commodity)
), correlated AS (
    SELECT market_id, commodity, other_id, corr(own_rank, other_rank) AS correlation FROM ranked GROUP BY ALL
    HAVING count(*) >= 12 AND min(own_rank) < max(own_rank) AND min(other_rank) < max(other_rank)
), listed AS (
    SELECT market_id, commodity, country_code, count(*)::INTEGER AS changes FROM changed GROUP BY ALL
)
SELECT market_id, commodity, country_code, changes, count(correlation) AS neighbours,
       avg(correlation) AS mean_correlation, max(correlation) AS max_correlation
FROM listed LEFT JOIN correlated USING (market_id, commodity)
WHERE changes >= 12
GROUP BY ALL
