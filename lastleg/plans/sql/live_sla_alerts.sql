-- uses: ranked_events
WITH checks AS (
    SELECT _ingested_at AS clock FROM ranked_events WHERE _ingested_at <= TIMESTAMP '2024-01-30 12:00:00'
    UNION SELECT TIMESTAMP '2024-01-30 12:00:00'),
known AS (
    SELECT clock, shipment_id, min(recency) AS recency
    FROM checks JOIN ranked_events ON _ingested_at <= clock
    GROUP BY ALL),
monitors AS (
    SELECT clock, shipment_id,
        epoch(date_trunc('second', estimated_delivery_ts_parsed) - date_trunc('second', clock))::BIGINT AS ahead,
        sign(ahead) * ((abs(ahead) + 18) // 36) / 100 AS hours,
        CASE WHEN status IN ('DELIVERED', 'FAILED_DELIVERY') THEN NULL
            WHEN hours < 0 THEN 'OVERDUE' WHEN hours <= 4 THEN 'AT_RISK' END AS seen,
        struct_pack(carrier_id, customer_id, destination_city, estimated_delivery_ts_parsed) AS context
    FROM known JOIN ranked_events USING (shipment_id, recency)),
changes AS (
    SELECT * FROM monitors QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY shipment_id ORDER BY clock)),
linked AS (
    SELECT *, lag(seen) OVER along AS previous_alert, lag(context) OVER along AS previous_context
    FROM changes WINDOW along AS (PARTITION BY shipment_id ORDER BY clock))
SELECT clock AS alerted_at, shipment_id, coalesce(seen, 'RESOLVED') AS alert, previous_alert,
    CASE WHEN seen IS NOT NULL THEN hours END AS hours_until_sla,
    unnest(CASE WHEN seen IS NULL THEN previous_context ELSE context END)
FROM linked
