-- uses: current_events
SELECT country_code, month_start, coalesce(event_type, 'unknown') AS event_type, count(*) AS event_count,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities, count(*) - count(fatalities) AS unknown_tolls,
       count(*) FILTER (is_corrected) AS corrected_events
FROM current_events
GROUP BY ALL
