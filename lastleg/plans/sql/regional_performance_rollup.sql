-- uses: clean_events
SELECT CASE grouping(region, carrier_id) WHEN 0 THEN 'carrier' WHEN 1 THEN 'region' ELSE 'total' END AS grain,
    region, carrier_id,
    count(*) FILTER (status = 'DELIVERED') AS delivered_count,
    count(*) FILTER (status = 'FAILED_DELIVERY') AS failed_count,
    count(DISTINCT shipment_id) AS shipment_count,
    delivered_count / count(*) AS success_share
FROM clean_events
WHERE status IN ('DELIVERED', 'FAILED_DELIVERY')
GROUP BY ROLLUP (region, carrier_id)
HAVING count(*) > 0
