-- uses: clean_events, shipment_deadlines
SELECT *
FROM shipment_deadlines
WHERE deadline < (SELECT max(event_timestamp_parsed) FROM clean_events)
    AND (delivered_at IS NULL OR delivered_at > deadline)
