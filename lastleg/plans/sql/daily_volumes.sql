-- uses: clean_events
SELECT carrier_id, event_timestamp_parsed::DATE AS day, count(DISTINCT shipment_id) AS volume
FROM clean_events
WHERE status = 'CREATED' AND carrier_id IS NOT NULL
GROUP BY ALL
