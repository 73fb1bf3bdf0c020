-- uses: tracks
WITH stages(status, stage) AS (VALUES
    ('CREATED', 1), ('PICKED_UP', 2), ('IN_TRANSIT', 3), ('OUT_FOR_DELIVERY', 4),
    ('DELIVERED', 5), ('FAILED_DELIVERY', 5)),
steps AS (
    SELECT *, lag(status) OVER track AS previous_status, stage - lag(stage) OVER track AS advance
    FROM tracks JOIN stages USING (status)
    WINDOW track AS (PARTITION BY shipment_id ORDER BY event_time))
SELECT shipment_id, event_time, carrier_id, previous_status, status,
    CASE WHEN previous_status = 'DELIVERED' AND status <> 'DELIVERED' THEN 'AFTER_DELIVERY'
        WHEN previous_status = 'FAILED_DELIVERY' THEN NULL
        WHEN advance < 0 THEN 'BACKWARD'
        WHEN advance > 1 THEN 'SKIPPED' END AS violation
FROM steps
WHERE violation IS NOT NULL
