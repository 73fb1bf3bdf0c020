-- uses: tracks
WITH promises AS (
    SELECT shipment_id, event_time, date_trunc('second', estimated_delivery_ts_parsed) AS promise,
        promise <> lag(promise) OVER (PARTITION BY shipment_id ORDER BY event_time) AS revised
    FROM tracks
    WHERE estimated_delivery_ts_parsed IS NOT NULL)
SELECT shipment_id, arg_min(promise, event_time) AS first_promise, arg_max(promise, event_time) AS last_promise,
    count(*) FILTER (revised) AS revision_count, date_diff('second', first_promise, last_promise) AS slip_seconds
FROM promises
GROUP BY shipment_id
HAVING revision_count > 0
