-- uses: latest_per_shipment
SELECT * FROM latest_per_shipment
