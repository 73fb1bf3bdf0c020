-- uses: active_shipments
SELECT shipment_id, carrier_id, status, destination_city, event_timestamp_parsed AS last_event_at,
    date_diff('microsecond', event_timestamp_parsed, TIMESTAMP '2024-01-30 12:00:00') / 3600e6 AS silent_hours
FROM active_shipments
WHERE event_timestamp_parsed < TIMESTAMP '2024-01-29 12:00:00'
