-- uses: bronze_of_later_files as shipment_events, clean_events, latest_per_shipment, sla_monitor, carrier_performance
SELECT 'bronze' AS layer, count(*) AS row_count FROM shipment_events
UNION ALL SELECT 'clean', count(*) FROM clean_events
UNION ALL SELECT 'state', count(*) FROM latest_per_shipment
UNION ALL SELECT 'sla_monitor', count(*) FROM sla_monitor
UNION ALL SELECT 'carrier_performance', count(*) FROM carrier_performance
