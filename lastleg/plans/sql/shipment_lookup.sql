-- uses: latest_per_shipment
SELECT dispute_id, d.shipment_id, s.shipment_id IS NOT NULL AS found, s.* EXCLUDE (shipment_id)
FROM shipment_disputes d LEFT JOIN latest_per_shipment s ON d.shipment_id = s.shipment_id
