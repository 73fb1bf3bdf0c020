-- uses: latest_per_shipment
WITH split AS (
    SELECT *, regexp_extract(event_timestamp,
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d{1,9})?(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['day', 'time', 'fraction', 'sign', 'hours', 'minutes']) AS part,
        ('0' || part['hours'])::INT * 60 + ('0' || part['minutes'])::INT AS zone_minutes
    FROM parsed_events
    WHERE NOT usable AND shipment_id IS NOT NULL AND event_id IS NOT NULL),
repaired AS (
    SELECT *, try_cast(part.day || ' ' || part.time || part.fraction[:7] AS TIMESTAMP)
        - to_minutes(zone_minutes * CASE part.sign WHEN '-' THEN -1 ELSE 1 END) AS repaired_time
    FROM split
    WHERE part.day >= '0001' AND zone_minutes <= 18 * 60),
offers AS (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS repaired_count
    FROM repaired
    WHERE repaired_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY repaired_time DESC, _ingested_at, event_id DESC, carrier_id DESC, status DESC, service_level DESC,
            origin_city DESC, destination_city DESC, estimated_delivery_ts_parsed DESC))
SELECT shipment_id, repaired_count,
    CASE WHEN s.status IS NULL THEN 'inserted' WHEN repaired_time > s.event_timestamp_parsed THEN 'updated'
        ELSE 'ignored' END AS merge_action,
    if(merge_action = 'ignored', s.carrier_id, o.carrier_id) AS carrier_id,
    if(merge_action = 'ignored', s.status, o.status) AS status,
    greatest(s.event_timestamp_parsed, repaired_time) AS event_timestamp_parsed,
    if(merge_action = 'ignored', s.estimated_delivery_ts_parsed, o.estimated_delivery_ts_parsed)
        AS estimated_delivery_ts_parsed
FROM offers o LEFT JOIN latest_per_shipment s USING (shipment_id)
