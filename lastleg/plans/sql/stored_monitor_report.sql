-- uses: ranked_events
WITH earlier AS (
    SELECT *,
        epoch(date_trunc('second', estimated_delivery_ts_parsed) - TIMESTAMP '2024-01-15 09:00:00')::BIGINT AS ahead,
        sign(ahead) * ((abs(ahead) + 18) // 36) / 100 AS hours_until_sla,
        CASE WHEN hours_until_sla < 0 THEN 'OVERDUE' ELSE 'AT_RISK' END AS sla_status
    FROM ranked_events
    WHERE _ingested_at <= TIMESTAMP '2024-01-15 09:00:00'
    QUALIFY recency = min(recency) OVER (PARTITION BY shipment_id))
SELECT shipment_id, m.carrier_id, m.status, hours_until_sla, sla_status,
    count(*) OVER (PARTITION BY sla_status) AS status_count,
    count(*) OVER (PARTITION BY sla_status, m.carrier_id) AS carrier_count,
    hours_until_sla BETWEEN 0 AND 1 AS expiring,
    s.status AS current_status, s.event_timestamp_parsed AS current_event_time,
    s.event_timestamp_parsed > m.event_timestamp_parsed AS outdated
FROM earlier m JOIN ranked_events s USING (shipment_id)
WHERE s.recency = 1 AND m.status NOT IN ('DELIVERED', 'FAILED_DELIVERY') AND hours_until_sla <= 4
