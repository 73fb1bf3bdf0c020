-- uses: state_at_version, latest_per_shipment
SELECT n.shipment_id, CASE WHEN o.shipment_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
    o.status AS old_status, n.status AS new_status, o.carrier_id AS old_carrier_id, n.carrier_id AS new_carrier_id,
    o.event_timestamp_parsed AS old_event_time, n.event_timestamp_parsed AS new_event_time
FROM latest_per_shipment n LEFT JOIN state_at_version o ON n.shipment_id = o.shipment_id
WHERE old_event_time IS DISTINCT FROM new_event_time AND EXISTS (SELECT * FROM state_at_version)
