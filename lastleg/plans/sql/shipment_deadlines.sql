-- uses: clean_events
SELECT shipment_id, min(estimated_delivery_ts_parsed) AS deadline,
    min(event_timestamp_parsed) FILTER (status = 'DELIVERED') AS delivered_at
FROM clean_events
GROUP BY ALL
