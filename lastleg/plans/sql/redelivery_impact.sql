-- uses: clean_events, dedup_events
WITH counts AS (
    SELECT date_trunc('week', event_timestamp_parsed)::TIMESTAMP AS week, carrier_id, service_level,
        count(*) FILTER (copy_count IS NULL) AS reported,
        count(*) FILTER (copy_count IS NULL AND status = 'DELIVERED') AS reported_deliveries,
        count(copy_count) AS once,
        count(copy_count) FILTER (status = 'DELIVERED') AS deliveries_once
    FROM (SELECT * FROM clean_events UNION ALL BY NAME SELECT * FROM dedup_events)
    WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')
    GROUP BY ALL)
SELECT week, carrier_id, service_level, reported AS reported_completed,
    round((reported_deliveries / nullif(reported, 0) * 100)::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS reported_rate,
    once AS distinct_completed,
    round((deliveries_once / nullif(once, 0) * 100)::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS distinct_rate
FROM counts
