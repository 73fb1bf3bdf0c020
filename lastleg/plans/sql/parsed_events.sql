SELECT * REPLACE (
        CASE WHEN upper(trim(status, ' ')) IN
                ('CREATED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY', 'DELIVERED', 'FAILED_DELIVERY')
            THEN upper(trim(status, ' ')) ELSE 'UNKNOWN' END AS status,
        make_timestamp(epoch_us(_ingested_at)) AS _ingested_at),
    status AS raw_status,
    CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
            AND event_timestamp >= '0001'
        THEN try_cast(event_timestamp AS TIMESTAMP) END AS event_timestamp_parsed,
    CASE WHEN regexp_full_match(estimated_delivery_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
            AND estimated_delivery_ts >= '0001'
        THEN try_cast(estimated_delivery_ts AS TIMESTAMP) END AS estimated_delivery_ts_parsed,
    event_id IS NOT NULL AND shipment_id IS NOT NULL AND event_timestamp_parsed IS NOT NULL AS usable
FROM shipment_events
