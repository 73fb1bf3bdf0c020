-- uses: clean_events, shipment_milestones
-- The shipments that were open five days before the data ends, and what became of them.
WITH open_then AS (
    SELECT shipment_id, min(estimated_delivery_ts_parsed) FILTER (status = 'CREATED') AS deadline
    FROM clean_events
    WHERE _ingested_at <= TIMESTAMP '2024-01-25 12:00:00'
    GROUP BY shipment_id
    HAVING bool_or(status = 'PICKED_UP') AND NOT bool_or(status = 'DELIVERED')
        AND deadline > TIMESTAMP '2024-01-25 12:00:00')
SELECT shipment_id, deadline, delivered_at IS NULL OR delivered_at > deadline AS late
FROM open_then JOIN shipment_milestones USING (shipment_id)
