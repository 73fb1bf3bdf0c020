-- uses: latest_per_shipment, sla_monitor
SELECT customer_id, count(*) AS shipment_count,
    count(*) FILTER (status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (status = 'FAILED_DELIVERY') AS failed_count,
    count(*) FILTER (status NOT IN ('DELIVERED', 'FAILED_DELIVERY')) AS active_count,
    count(*) FILTER (sla_status = 'OVERDUE') AS overdue_count,
    first(carrier_id ORDER BY carried DESC, carrier_id) FILTER (carrier_id IS NOT NULL) AS main_carrier
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, carrier_id) AS carried FROM latest_per_shipment)
LEFT JOIN (SELECT shipment_id, sla_status FROM sla_monitor) USING (shipment_id)
GROUP BY ALL
