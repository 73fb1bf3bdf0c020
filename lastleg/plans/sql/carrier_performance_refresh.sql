-- uses: clean_events, carrier_performance
SELECT p.*,
    CASE WHEN min(_ingested_at) > TIMESTAMP '2024-01-15 09:00:00' THEN 'inserted'
        WHEN max(_ingested_at) <= TIMESTAMP '2024-01-15 09:00:00' THEN 'unchanged'
        ELSE 'updated' END AS refresh_action
FROM carrier_performance p
JOIN clean_events e ON p.week = date_trunc('week', e.event_timestamp_parsed)
    AND p.carrier_id IS NOT DISTINCT FROM e.carrier_id AND p.service_level IS NOT DISTINCT FROM e.service_level
WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')
GROUP BY ALL
