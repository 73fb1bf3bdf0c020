-- uses: clean_events
WITH scans AS (
    SELECT *, event_timestamp_parsed - INTERVAL 30 MINUTE > lag(event_timestamp_parsed) OVER (
        PARTITION BY carrier_id, destination_city ORDER BY event_timestamp_parsed) AS after_pause
    FROM clean_events
    WHERE status IN ('OUT_FOR_DELIVERY', 'DELIVERED', 'FAILED_DELIVERY')
        AND carrier_id IS NOT NULL AND destination_city IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY carrier_id, destination_city ORDER BY event_timestamp_parsed) AS pauses
    FROM scans)
SELECT carrier_id, destination_city, min(event_timestamp_parsed) AS round_start,
    max(event_timestamp_parsed) AS round_end, count(*) AS event_count,
    count(*) FILTER (status = 'DELIVERED') AS delivered_count
FROM numbered
GROUP BY carrier_id, destination_city, pauses
