-- uses: ranked_events
SELECT shipment_id, carrier_id, status, service_level, origin_city, destination_city, event_timestamp_parsed,
    estimated_delivery_ts_parsed, weight_kg, customer_id
FROM ranked_events
WHERE event_timestamp_parsed <= TIMESTAMP '2024-01-15 09:00:00'
QUALIFY recency = min(recency) OVER (PARTITION BY shipment_id)
