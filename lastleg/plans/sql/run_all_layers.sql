-- uses: bronze_of_one_run as shipment_events, sla_monitor
SELECT * FROM sla_monitor
