-- uses: shipment_milestones
SELECT shipment_id, date_diff('microsecond', picked_up_at, delivered_at) / 3600e6 AS actual_hours
FROM shipment_milestones
WHERE picked_up_at >= TIMESTAMP '2024-01-22' AND delivered_at >= picked_up_at
