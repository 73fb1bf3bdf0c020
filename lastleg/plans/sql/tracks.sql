-- uses: ranked_events
SELECT shipment_id, event_timestamp_parsed AS event_time, carrier_id, status, estimated_delivery_ts_parsed
FROM ranked_events
QUALIFY recency = min(recency) OVER (PARTITION BY shipment_id, event_timestamp_parsed)
