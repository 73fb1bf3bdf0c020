-- uses: sla_monitor
SELECT (row_number() OVER (ORDER BY hours_until_sla, shipment_id))::INTEGER AS urgency_rank, *
FROM sla_monitor
QUALIFY urgency_rank <= 5
