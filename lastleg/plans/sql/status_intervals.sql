-- uses: tracks
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY shipment_id, status ORDER BY event_time) AS island
    FROM tracks)
SELECT shipment_id, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY shipment_id ORDER BY min(event_time)) AS valid_to,
    status, count(*) AS scan_count
FROM islands
GROUP BY shipment_id, status, island
