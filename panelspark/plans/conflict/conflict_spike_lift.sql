-- uses: country_market_months, current_events
WITH judged AS (
    SELECT country_code, month_start, price >= 1.25 * median(price) OVER year_before AS is_spike
    FROM country_market_months
    WINDOW year_before AS (
        PARTITION BY country_code, market_id, commodity ORDER BY month_start
        RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
    QUALIFY count(*) OVER year_before >= 6
), troubled AS (
    SELECT DISTINCT country_code, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS follows_conflict
    FROM current_events
), counts AS (
    SELECT country_code,
           count(*) FILTER (follows_conflict) AS judged_conflict,
           count(*) FILTER (follows_conflict AND is_spike) AS spikes_conflict,
           count(*) FILTER (follows_conflict IS NULL) AS judged_calm,
           count(*) FILTER (follows_conflict IS NULL AND is_spike) AS spikes_calm
    FROM judged LEFT JOIN troubled USING (country_code, month_start) GROUP BY country_code
)
SELECT *, CASE WHEN judged_conflict > 0 AND spikes_calm > 0
               THEN (spikes_conflict / judged_conflict) / (spikes_calm / judged_calm) END AS lift
FROM counts
