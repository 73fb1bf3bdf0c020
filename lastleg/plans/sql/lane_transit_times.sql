-- uses: transit_times
SELECT origin_city, destination_city, service_level, count(*) AS shipment_count,
    quantile_cont(transit, 0.5) / 3600e6 AS median_hours, quantile_cont(transit, 0.9) / 3600e6 AS p90_hours,
    max(transit) / 3600e6 AS max_hours
FROM transit_times
GROUP BY ALL
