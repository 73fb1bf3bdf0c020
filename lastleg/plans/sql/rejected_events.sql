-- uses: parsed_events
SELECT event_id, shipment_id, carrier_id, raw_status AS status, event_timestamp, _source_file, _ingested_at,
    CASE WHEN shipment_id IS NULL THEN 'NO_SHIPMENT_ID'
        WHEN event_id IS NULL THEN 'NO_EVENT_ID'
        WHEN event_timestamp IS NULL THEN 'NO_EVENT_TIME'
        ELSE 'BAD_EVENT_TIME' END AS reason
FROM parsed_events
WHERE NOT usable
