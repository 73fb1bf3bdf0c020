-- uses: tracks
WITH steps AS (
    SELECT carrier_id, status AS from_status, lead(status) OVER track AS to_status,
        date_diff('microsecond', event_time, lead(event_time) OVER track) AS gap
    FROM tracks
    WINDOW track AS (PARTITION BY shipment_id ORDER BY event_time))
SELECT carrier_id, from_status, to_status, count(*) AS transition_count,
    quantile_cont(gap, 0.5) / 3600e6 AS median_hours, max(gap) / 3600e6 AS max_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
