-- uses: tracks, latest_per_shipment
-- Follows every walk step by step, until what is left of its chance no longer matters.
WITH RECURSIVE steps AS (
    SELECT l.carrier_id, t.status, coalesce(lead(t.status) OVER track, 'undelivered') AS next_status
    FROM tracks t JOIN latest_per_shipment l USING (shipment_id)
    WINDOW track AS (PARTITION BY shipment_id ORDER BY event_time)
    QUALIFY NOT bool_or(t.status = 'DELIVERED') OVER track),
moves AS (
    SELECT carrier_id, status, next_status, sum(count(*)) OVER (PARTITION BY carrier_id, status) AS step_count,
        count(*) / step_count AS chance
    FROM steps
    GROUP BY carrier_id, status, next_status),
walks AS (
    SELECT carrier_id, status, step_count, next_status AS reached, chance FROM moves
    UNION ALL
    SELECT w.carrier_id, w.status, w.step_count, m.next_status, sum(w.chance * m.chance)
    FROM walks w JOIN moves m ON w.carrier_id IS NOT DISTINCT FROM m.carrier_id AND w.reached = m.status
    WHERE w.chance > 1e-18
    GROUP BY ALL)
SELECT carrier_id, status, step_count::BIGINT AS step_count,
    coalesce(sum(chance) FILTER (reached = 'DELIVERED'), 0) AS delivery_probability, sum(chance) AS expected_steps
FROM walks
GROUP BY ALL
