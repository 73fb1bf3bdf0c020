-- uses: ranked_events
SELECT shipment_id, arg_min(status, recency) AS status, max(event_timestamp_parsed) AS event_timestamp_parsed,
    count(*) AS events_received
FROM ranked_events
GROUP BY ALL
