-- uses: ranked_events
SELECT shipment_id, carrier_id, status, service_level, origin_city, destination_city, event_timestamp_parsed,
    estimated_delivery_ts_parsed, weight_kg, customer_id
FROM ranked_events
WHERE recency = 1
