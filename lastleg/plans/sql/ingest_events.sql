-- uses: landed_objects
SELECT body ->> 'event_id' AS event_id, body ->> 'shipment_id' AS shipment_id, body ->> 'carrier_id' AS carrier_id,
    body ->> 'status' AS status, body ->> 'event_timestamp' AS event_timestamp,
    body ->> 'origin_city' AS origin_city, body ->> 'destination_city' AS destination_city,
    body ->> 'service_level' AS service_level, body ->> 'estimated_delivery_ts' AS estimated_delivery_ts,
    CASE WHEN json_type(body, '$.weight_kg') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (body ->> 'weight_kg')::FLOAT END AS weight_kg,
    body ->> 'customer_id' AS customer_id, body ->> 'region' AS region, batch_id
FROM landed_objects
