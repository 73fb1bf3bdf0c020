-- uses: parsed_events
SELECT _source_file, min(_ingested_at) AS ingested_at, count(*) AS row_count,
    count(*) FILTER (NOT usable) AS rejected_count,
    count(*) FILTER (usable AND status = 'UNKNOWN') AS unknown_status_count,
    count(*) FILTER (usable AND estimated_delivery_ts_parsed IS NULL) AS no_promise_count,
    count(*) FILTER (usable AND _ingested_at > first_arrival) AS redelivered_count
FROM (SELECT *, min(_ingested_at) FILTER (usable) OVER (PARTITION BY event_id) AS first_arrival FROM parsed_events)
GROUP BY ALL
