-- uses: latest_per_shipment
SELECT status, count(*) AS shipment_count FROM latest_per_shipment GROUP BY ALL
