-- uses: parsed_events
SELECT carrier_id, raw_status, count(*) AS event_count, count(DISTINCT shipment_id) AS shipment_count,
    min(event_timestamp_parsed) AS first_seen
FROM parsed_events
WHERE usable AND status = 'UNKNOWN'
GROUP BY ALL
