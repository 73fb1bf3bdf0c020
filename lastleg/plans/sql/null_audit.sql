-- uses: parsed_events
SELECT layer, count(usable) AS row_count,
    count(usable) FILTER (event_id IS NULL) AS null_event_ids,
    count(usable) FILTER (shipment_id IS NULL) AS null_shipment_ids,
    count(usable) FILTER (event_timestamp_parsed IS NULL) AS null_timestamps,
    count(usable) FILTER (estimated_delivery_ts_parsed IS NULL) AS null_promised_times
FROM (VALUES ('bronze'), ('clean')) layers(layer) LEFT JOIN parsed_events ON layer = 'bronze' OR usable
GROUP BY ALL
