-- uses: shipment_deadlines, latest_per_shipment
SELECT date_trunc('week', delivered_at)::TIMESTAMP AS week, carrier_id, service_level, count(*) AS delivered_count,
    count(*) FILTER (delivered_at <= deadline) AS on_time_count,
    count(*) FILTER (delivered_at > deadline) AS late_count,
    on_time_count / nullif(on_time_count + late_count, 0) AS on_time_share
FROM shipment_deadlines JOIN latest_per_shipment USING (shipment_id)
WHERE delivered_at IS NOT NULL
GROUP BY 1, 2, 3
