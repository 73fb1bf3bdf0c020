-- uses: clean_events
SELECT d.shipment_id, d.event_timestamp_parsed AS dispatched_at,
    first(o.status ORDER BY o.event_timestamp_parsed, o.status) AS outcome,
    min(o.event_timestamp_parsed) AS outcome_at
FROM (SELECT * FROM clean_events WHERE status = 'OUT_FOR_DELIVERY') d
LEFT JOIN (SELECT * FROM clean_events WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')) o
    ON d.shipment_id = o.shipment_id
    AND o.event_timestamp_parsed BETWEEN d.event_timestamp_parsed AND d.event_timestamp_parsed + INTERVAL 12 HOUR
GROUP BY 1, 2
