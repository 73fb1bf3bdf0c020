-- uses: clean_events
SELECT shipment_id,
    min(event_timestamp_parsed) FILTER (status = 'CREATED') AS created_at,
    min(event_timestamp_parsed) FILTER (status = 'PICKED_UP') AS picked_up_at,
    min(event_timestamp_parsed) FILTER (status = 'IN_TRANSIT') AS in_transit_at,
    min(event_timestamp_parsed) FILTER (status = 'OUT_FOR_DELIVERY') AS out_for_delivery_at,
    min(event_timestamp_parsed) FILTER (status = 'DELIVERED') AS delivered_at,
    count(DISTINCT event_timestamp_parsed) FILTER (status = 'FAILED_DELIVERY') AS failed_attempts,
    max(event_timestamp_parsed) AS last_event_at
FROM clean_events
GROUP BY ALL
