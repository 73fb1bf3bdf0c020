-- uses: shipment_milestones, latest_per_shipment
SELECT l.*, date_diff('microsecond', picked_up_at, delivered_at) AS transit
FROM shipment_milestones JOIN latest_per_shipment l USING (shipment_id)
WHERE delivered_at >= picked_up_at
