-- uses: state_at_version, state_at_timestamp, latest_per_shipment
SELECT dispute_id, shipment_id,
    v.status AS version_status, v.event_timestamp_parsed AS version_event_time,
    m.status AS moment_status, m.event_timestamp_parsed AS moment_event_time,
    c.status AS current_status, c.event_timestamp_parsed AS current_event_time
FROM shipment_disputes
LEFT JOIN state_at_version v USING (shipment_id)
LEFT JOIN state_at_timestamp m USING (shipment_id)
LEFT JOIN latest_per_shipment c USING (shipment_id)
