-- uses: clean_events
SELECT date_trunc('week', event_timestamp_parsed)::TIMESTAMP AS week, carrier_id, service_level,
    count(*) FILTER (status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (status = 'FAILED_DELIVERY') AS failed_count,
    count(*) AS total_completed,
    round((delivered_count / total_completed * 100)::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS delivery_success_rate
FROM clean_events
WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')
GROUP BY 1, 2, 3
