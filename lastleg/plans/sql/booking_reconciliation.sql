-- uses: latest_per_shipment
WITH booked AS (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS bookings
    FROM shipment_bookings
    WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY created_at DESC, booking_id DESC) = 1)
SELECT coalesce(b.shipment_id, s.shipment_id) AS shipment_id, coalesce(bookings, 0) AS booking_count, booking_id,
    status,
    CASE WHEN b.shipment_id IS NULL THEN 'NOT_BOOKED'
        WHEN s.shipment_id IS NULL THEN 'NEVER_SCANNED'
        WHEN b.service_level IS DISTINCT FROM s.service_level
            OR b.destination_city IS DISTINCT FROM s.destination_city THEN 'DIFFERS'
        ELSE 'AGREES' END AS outcome
FROM booked b FULL JOIN latest_per_shipment s ON b.shipment_id = s.shipment_id
