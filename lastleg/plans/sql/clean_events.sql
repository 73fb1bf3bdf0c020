-- uses: parsed_events
SELECT event_id, shipment_id, carrier_id, status, origin_city, destination_city, service_level, weight_kg,
    customer_id, region, _source_file, _ingested_at, event_timestamp_parsed, estimated_delivery_ts_parsed
FROM parsed_events
WHERE usable
