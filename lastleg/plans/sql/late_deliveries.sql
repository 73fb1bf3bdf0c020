-- uses: clean_events, shipment_milestones
WITH promises AS (
    SELECT shipment_id, min(estimated_delivery_ts_parsed) AS deadline
    FROM clean_events
    WHERE status = 'CREATED'
    GROUP BY ALL)
SELECT shipment_id, delivered_at IS NULL OR delivered_at > deadline AS late
FROM shipment_milestones JOIN promises USING (shipment_id)
WHERE picked_up_at >= TIMESTAMP '2024-01-22' AND deadline <= TIMESTAMP '2024-01-30 12:00:00'
