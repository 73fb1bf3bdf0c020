-- uses: latest_per_shipment
WITH RECURSIVE links AS (
    SELECT DISTINCT carrier_id, unnest([origin_city, destination_city]) AS city,
        unnest([destination_city, origin_city]) AS neighbour
    FROM latest_per_shipment
    WHERE carrier_id IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL),
reach AS (
    SELECT carrier_id, city, city AS reached FROM links
    UNION
    SELECT r.carrier_id, r.city, l.neighbour
    FROM reach r JOIN links l ON r.carrier_id = l.carrier_id AND r.reached = l.city)
SELECT carrier_id, city, min(reached) AS area, count(*) AS area_size FROM reach GROUP BY ALL
