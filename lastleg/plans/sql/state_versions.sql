-- uses: versioned_events
SELECT v.version, shipment_id, carrier_id, status, service_level, origin_city, destination_city,
    event_timestamp_parsed, estimated_delivery_ts_parsed, weight_kg, customer_id
FROM (SELECT DISTINCT version FROM versioned_events) v JOIN versioned_events e ON e.version <= v.version
QUALIFY recency = min(recency) OVER (PARTITION BY v.version, shipment_id)
