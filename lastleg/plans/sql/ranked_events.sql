-- uses: clean_events
SELECT *, row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY event_timestamp_parsed DESC, _ingested_at, event_id DESC, carrier_id DESC, status DESC,
        service_level DESC, origin_city DESC, destination_city DESC, estimated_delivery_ts_parsed DESC,
        weight_kg DESC, customer_id DESC) AS recency
FROM clean_events
