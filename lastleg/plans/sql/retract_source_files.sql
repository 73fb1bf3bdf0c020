-- uses: ranked_events
WITH marked AS (
    SELECT shipment_id, recency,
        _source_file IN (SELECT _source_file FROM parsed_events WHERE _ingested_at::DATE = '2024-01-24') AS withdrawn,
        struct_pack(carrier_id, status, service_level, origin_city, destination_city, event_timestamp_parsed,
            estimated_delivery_ts_parsed, weight_kg, customer_id) AS state
    FROM ranked_events),
shipments AS (
    SELECT shipment_id, count(*) FILTER (withdrawn) AS removed_count,
        arg_min(state, recency) AS earlier, arg_min(state, recency) FILTER (NOT withdrawn) AS later
    FROM marked GROUP BY ALL)
SELECT shipment_id, removed_count,
    CASE WHEN later IS NULL THEN 'deleted' WHEN earlier IS DISTINCT FROM later THEN 'reverted' ELSE 'unchanged' END
        AS state_action,
    earlier.status AS old_status, earlier.event_timestamp_parsed AS old_event_time,
    later.status AS new_status, later.event_timestamp_parsed AS new_event_time
FROM shipments
WHERE removed_count > 0
