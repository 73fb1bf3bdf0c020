-- uses: clean_events, latest_per_shipment
WITH attempts AS (
    SELECT shipment_id, event_timestamp_parsed, bool_or(status = 'DELIVERED') AS succeeded
    FROM clean_events
    WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')
    GROUP BY ALL),
shipments AS (
    SELECT shipment_id, count(*) AS tries, arg_min(succeeded, event_timestamp_parsed) AS at_once,
        bool_or(succeeded) AS ever
    FROM attempts
    GROUP BY ALL)
SELECT carrier_id, count(*) AS shipment_count, sum(tries)::BIGINT AS attempt_count,
    count(*) FILTER (at_once) AS first_try_count,
    count(*) FILTER (ever AND NOT at_once) AS later_count,
    count(*) FILTER (NOT ever) AS undelivered_count
FROM shipments JOIN latest_per_shipment USING (shipment_id)
GROUP BY ALL
