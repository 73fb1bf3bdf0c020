-- uses: sla_monitor
SELECT carrier_id, sla_status, count(*) AS shipment_count FROM sla_monitor GROUP BY ALL
