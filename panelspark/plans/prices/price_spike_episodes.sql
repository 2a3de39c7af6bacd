-- uses: judged_market_months
WITH spikes AS (
    SELECT *, month_start - to_months(
        (row_number() OVER (PARTITION BY market_id, commodity ORDER BY month_start))::INTEGER) AS episode
    FROM judged_market_months WHERE is_spike
)
SELECT market_id, commodity, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INTEGER AS spike_months, max(ratio) AS peak_ratio,
       first(month_start ORDER BY ratio DESC, month_start) AS peak_month
FROM spikes
GROUP BY market_id, commodity, episode
