-- uses: tracks
WITH steps AS (
    SELECT shipment_id, carrier_id AS from_carrier, lead(carrier_id) OVER track AS to_carrier,
        date_diff('microsecond', event_time, lead(event_time) OVER track) AS gap
    FROM tracks
    WHERE carrier_id IS NOT NULL
    WINDOW track AS (PARTITION BY shipment_id ORDER BY event_time))
SELECT from_carrier, to_carrier, count(*) AS handoff_count, count(DISTINCT shipment_id) AS shipment_count,
    quantile_cont(gap, 0.5) / 3600e6 AS median_gap_hours
FROM steps
WHERE from_carrier <> to_carrier
GROUP BY ALL
