-- uses: clean_events, latest_per_shipment, sla_monitor
WITH ids(layer, id, copies) AS (
    SELECT 'bronze', event_id, count(*) FROM shipment_events GROUP BY event_id
    UNION ALL SELECT 'clean', event_id, count(*) FROM clean_events GROUP BY event_id
    UNION ALL SELECT 'state', shipment_id, count(*) FROM latest_per_shipment GROUP BY shipment_id
    UNION ALL SELECT 'sla_monitor', shipment_id, count(*) FROM sla_monitor GROUP BY shipment_id)
SELECT layer, coalesce(sum(copies), 0)::BIGINT AS row_count, count(id) AS distinct_keys,
    count(id) FILTER (copies > 1) AS repeated_keys
FROM (VALUES ('bronze'), ('clean'), ('state'), ('sla_monitor')) layers(layer) LEFT JOIN ids USING (layer)
GROUP BY ALL
