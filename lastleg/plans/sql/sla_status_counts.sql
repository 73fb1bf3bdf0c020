-- uses: sla_monitor
SELECT sla_status, count(*) AS shipment_count FROM sla_monitor GROUP BY ALL
