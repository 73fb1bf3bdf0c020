-- uses: latest_per_shipment
SELECT * FROM latest_per_shipment WHERE status NOT IN ('DELIVERED', 'FAILED_DELIVERY')
