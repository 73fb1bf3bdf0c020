-- uses: ranked_events
WITH clocks AS (
    SELECT unnest(generate_series(min(_ingested_at)::DATE, max(_ingested_at)::DATE, INTERVAL 1 DAY))
        + INTERVAL 12 HOUR AS clock
    FROM ranked_events),
states AS (
    SELECT clock, carrier_id, status,
        epoch(date_trunc('second', estimated_delivery_ts_parsed) - clock)::BIGINT AS ahead,
        sign(ahead) * ((abs(ahead) + 18) // 36) / 100 AS hours_left
    FROM clocks JOIN ranked_events ON _ingested_at <= clock
    QUALIFY recency = min(recency) OVER (PARTITION BY clock, shipment_id))
SELECT clock::DATE AS monitor_date, carrier_id, count(*) AS active_count,
    count(*) FILTER (hours_left BETWEEN 0 AND 4) AS at_risk_count,
    count(*) FILTER (hours_left < 0) AS overdue_count
FROM states
WHERE status NOT IN ('DELIVERED', 'FAILED_DELIVERY')
GROUP BY ALL
