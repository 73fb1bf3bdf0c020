-- uses: bronze_of_two_runs as shipment_events, clean_events
SELECT 'bronze' AS layer, region, count(*) AS row_count FROM shipment_events GROUP BY region
UNION ALL
SELECT 'clean', region, count(*) FROM clean_events GROUP BY region
