-- uses: clean_events, shipment_milestones
SELECT shipment_id, first(status ORDER BY event_timestamp_parsed, status) = 'FAILED_DELIVERY' AS failed
FROM shipment_milestones JOIN clean_events USING (shipment_id)
WHERE out_for_delivery_at >= TIMESTAMP '2024-01-22'
    AND status IN ('DELIVERED', 'FAILED_DELIVERY') AND event_timestamp_parsed >= out_for_delivery_at
GROUP BY shipment_id
