-- uses: parsed_events
SELECT event_id, count(*) AS row_count, count(DISTINCT _source_file) AS file_count,
    count(DISTINCT (shipment_id, carrier_id, raw_status, event_timestamp, origin_city, destination_city,
        service_level, estimated_delivery_ts, weight_kg, customer_id, region)) AS variant_count,
    min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM parsed_events
WHERE event_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
