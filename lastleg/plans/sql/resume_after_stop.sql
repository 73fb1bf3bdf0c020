-- uses: bronze_of_two_runs as shipment_events, clean_events, latest_per_shipment
SELECT *
FROM latest_per_shipment
JOIN (SELECT shipment_id, count(*) AS event_count FROM clean_events GROUP BY ALL) USING (shipment_id)
