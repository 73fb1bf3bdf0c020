-- uses: clean_events
SELECT date_trunc('hour', event_timestamp_parsed) - to_hours(hours_back) AS window_start, carrier_id,
    count(*) AS total_completed, count(*) FILTER (status = 'FAILED_DELIVERY') AS failed_count,
    failed_count >= 3 AND 4 * failed_count >= total_completed AS spike
FROM (SELECT *, unnest(range(6)) AS hours_back FROM clean_events)
WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')
GROUP BY 1, 2
