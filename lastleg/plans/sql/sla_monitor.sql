-- uses: active_shipments
WITH timed AS (
    SELECT *,
        epoch(date_trunc('second', estimated_delivery_ts_parsed) - TIMESTAMP '2024-01-30 12:00:00')::BIGINT AS ahead,
        sign(ahead) * ((abs(ahead) + 18) // 36) / 100 AS hours_until_sla
    FROM active_shipments)
SELECT shipment_id, carrier_id, status, service_level, destination_city, customer_id, estimated_delivery_ts_parsed,
    hours_until_sla, CASE WHEN hours_until_sla < 0 THEN 'OVERDUE' ELSE 'AT_RISK' END AS sla_status
FROM timed
WHERE hours_until_sla <= 4
