SELECT booking_id, shipment_id, service_level, make_timestamp(epoch_us(b.created_at)) AS created_at,
    CASE WHEN service_level = 'express' THEN 24 ELSE 48 END AS sla_hours,
    make_timestamp(epoch_us(b.created_at)) + to_hours(sla_hours) AS promised_at
FROM shipment_bookings b
