-- uses: transit_times
WITH RECURSIVE lanes AS (
    SELECT origin_city, destination_city, quantile_cont(transit, 0.5) AS cost
    FROM transit_times
    WHERE origin_city <> destination_city
    GROUP BY ALL),
routes(origin_city, destination_city, cost) USING KEY (origin_city, destination_city) AS (
    SELECT * FROM lanes
    UNION ALL
    SELECT r.origin_city, l.destination_city, min(r.cost + l.cost)
    FROM routes r
    JOIN lanes l ON r.destination_city = l.origin_city AND r.origin_city <> l.destination_city
    LEFT JOIN recurring.routes best ON best.origin_city = r.origin_city AND best.destination_city = l.destination_city
    WHERE best.cost IS NULL OR r.cost + l.cost < best.cost
    GROUP BY ALL)
SELECT origin_city, destination_city, routes.cost / 3600e6 AS best_hours, lanes.cost / 3600e6 AS direct_hours
FROM routes LEFT JOIN lanes USING (origin_city, destination_city)
