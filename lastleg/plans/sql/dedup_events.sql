-- uses: clean_events
SELECT *, count(*) OVER (PARTITION BY event_id, event_timestamp_parsed) AS copy_count
FROM clean_events
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id, event_timestamp_parsed
    ORDER BY _ingested_at, shipment_id DESC, carrier_id DESC, status DESC, origin_city DESC, destination_city DESC,
        service_level DESC, weight_kg DESC, customer_id DESC, region DESC, _source_file DESC,
        estimated_delivery_ts_parsed DESC)
