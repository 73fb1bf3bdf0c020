-- uses: ranked_events
SELECT dispute_id, shipment_id, disputed_at,
    arg_min(status, recency) FILTER (_ingested_at <= disputed_at) AS known_status,
    max(event_timestamp_parsed) FILTER (_ingested_at <= disputed_at) AS known_event_time,
    arg_min(status, recency) FILTER (event_timestamp_parsed <= disputed_at) AS actual_status,
    max(event_timestamp_parsed) FILTER (event_timestamp_parsed <= disputed_at) AS actual_event_time
FROM (SELECT dispute_id, shipment_id, make_timestamp(epoch_us(disputed_at)) AS disputed_at FROM shipment_disputes)
LEFT JOIN ranked_events USING (shipment_id)
GROUP BY dispute_id, shipment_id, disputed_at
