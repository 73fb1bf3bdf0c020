-- uses: promised_delivery, clean_events
WITH planned AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS step,
        unnest(['CREATED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY', 'DELIVERED']) AS status
    FROM promised_delivery
    WHERE created_at IS NOT NULL),
actual AS (SELECT shipment_id, status, min(event_timestamp_parsed) AS actual_at FROM clean_events GROUP BY ALL)
SELECT booking_id, step, shipment_id, status, created_at + to_hours(3 * step) AS planned_at, actual_at,
    date_diff('microsecond', planned_at, actual_at) / 3600e6 AS delay_hours
FROM planned LEFT JOIN actual USING (shipment_id, status)
